"""CSV snapshots written with a header and read back binding columns by
name.

Spark binds a user schema to CSV fields by position; a reordered or narrower
file would shift values into the wrong columns. Reading every field as text
under its header name and casting by name avoids that. Writing uses
RFC 4180 quoting (a doubled quote escapes a quote) and microsecond
timestamps so that a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnkit.functions.text import parse_float, parse_int

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A file whose fields may hold line breaks is read by one task.
ROWS_PER_FILE = 200_000
_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV under ``path``, in compressed files of at most
    ``ROWS_PER_FILE`` rows."""
    writer = df.write.mode(mode).options(**_OPTIONS).option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read headed CSV as text and cast each column of ``schema`` by name.

    Numbers that do not parse become null. Columns absent from the files
    are null; extra columns are dropped.
    """
    raw = spark.read.options(**_OPTIONS).option("multiLine", "true" if multiline else "false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        if t == "string":
            cols.append(c.alias(f.name))
        elif t in ("float", "double"):
            cols.append(parse_float(c, t).alias(f.name))
        elif t == "integer":
            cols.append(parse_int(c).alias(f.name))
        elif t == "long":
            cols.append(c.try_cast("bigint").alias(f.name))
        elif t == "timestamp":
            cols.append(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
