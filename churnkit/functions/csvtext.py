"""Splitting CSV text lines into fields with built-in regular expressions.

A field is either double-quoted (a doubled quote inside stands for one quote)
or runs to the next comma. Possessive quantifiers keep the Java regex engine
from backtracking or recursing on long quoted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field, anchored after the line start or a comma.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return: it ends the line, it is not data.
    Lines without any, which are found fast, skip the regular expression."""
    return F.when(F.contains(line, F.lit("\r")), F.regexp_replace(line, r"\r$", "")).otherwise(line)


def csv_fields(line: Column) -> Column:
    """array<string> of the line's fields, quotes removed and doubled quotes
    unescaped. An empty line has no fields.

    Lines without a double quote, the common case, are split on commas
    directly; only quoted lines go through the regular expression.
    """
    text = strip_cr(line)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    quoted_fields = F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1), unquote)
    return (
        F.when(text == "", F.array().cast("array<string>"))
        .when(F.instr(text, '"') > 0, quoted_fields)
        .otherwise(F.split(text, ",", -1))
    )
