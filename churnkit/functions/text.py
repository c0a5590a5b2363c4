"""Cleaning and parsing of text fields.

A raw export carries padded strings, blanks standing for missing values and
numbers written as text ('1,234.50', 'n/a', 'NaN'). These expressions turn
them into nulls and typed values without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters trimmed from both ends of a text value: space, tab, CR, LF.
WHITESPACE = " \t\r\n"

# A decimal number: optional sign, digits with at most one point, optional
# exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special float spellings accepted besides decimals.
SPECIAL_FLOAT_PATTERN = r"^(Infinity|NaN)$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# Either of the two above, as one expression.
FLOAT_TEXT_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)$"


def clean_string(c: Column) -> Column:
    """Trim surrounding white space; an empty result becomes null."""
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_string` to every string column, keeping names,
    order and the other columns' values and types."""
    cols = [
        clean_string(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number (no thousands separators)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_float(c: Column, dtype: str = "float") -> Column:
    """Text to a floating value: a decimal number, 'NaN' or 'Infinity'
    (values too large become infinite); anything else is null."""
    return F.when(c.rlike(FLOAT_TEXT_PATTERN), c.try_cast(dtype))


def parse_int(c: Column) -> Column:
    """Whole-number text to an int; other text or out-of-range values are null."""
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))
