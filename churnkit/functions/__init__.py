"""Column expressions built from Spark's built-in functions only: they run
inside the JVM next to the scan, with no Python evaluation."""

from churnkit.functions.text import (
    WHITESPACE,
    clean_string,
    clean_strings,
    is_decimal_text,
    parse_float,
    parse_int,
)
from churnkit.functions.keyed import keyed_u32, poisson_copies, poisson_thresholds
from churnkit.functions.csvtext import csv_fields, strip_cr
