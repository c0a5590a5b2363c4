"""CSV files whose quoted fields may span lines, read in splits.

Spark's multi-line CSV reader gives each file to one task. Here every split is
read line by line, and the number of quotes before a line tells whether it lies
inside a quoted field: a quote that is written twice leaves the number even.
Only the count of quotes in earlier splits has to be carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.text import WHITESPACE
from churnkit.operators.running import running_totals

BYTE_ORDER_MARK = "﻿"


def store_files(files: DataFrame, folder: str) -> None:
    """Write the text ``content`` of each row as a file of its own under
    ``folder``, which keeps its ``file_name``."""
    files.select("file_name", F.col("content").alias("value")).write.partitionBy("file_name").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files that :func:`store_files` has written: ``file_name,
    block, row, line``. Lines end at line feeds; carriage returns are kept."""
    text = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
    return text.select(
        "file_name", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")
    )


def quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def unclosed_files(lines: DataFrame) -> DataFrame:
    """``file_name`` of the files that end inside a quoted field."""
    return lines.groupBy("file_name").agg(F.sum(quotes(F.col("line"))).alias("quotes")).where("quotes % 2 = 1").select("file_name")


def split_records(lines: DataFrame) -> DataFrame:
    """CSV records of each file: ``file_name``, ``line_no`` (its first record,
    the header, has 0) and ``line``, the record's text with its line breaks.

    Blank lines between records and a byte-order mark are left out. Records of
    one line, which most are, stay where they are; only the lines of longer
    ones are brought together. Files that end inside a quoted field keep their
    one-line records, see :func:`unclosed_files`.
    """
    counted = running_totals(lines.withColumn("own", quotes(F.col("line"))), "file_name", {"quotes": (F.col("own"), F.sum, Column.__add__)})
    inside = (F.col("quotes") - F.col("own")) % 2 == 1
    blank = F.btrim("line", F.lit(WHITESPACE + BYTE_ORDER_MARK)) == ""
    told = counted.withColumn("begins", F.when(inside, 0).otherwise(1)).where(inside | ~blank)
    numbered = running_totals(told, "file_name", {"number": (F.col("begins"), F.sum, Column.__add__)})
    whole = (F.col("begins") == 1) & (F.col("own") % 2 == 0)
    parts = numbered.where(~whole).join(unclosed_files(lines), "file_name", "left_anti")
    ordered = F.array_sort(F.collect_list(F.struct("block", "row", "line")))
    joined = parts.groupBy("file_name", "number").agg(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("line"))
    records = numbered.where(whole).select("file_name", "number", "line").unionByName(joined)
    unmarked = F.when(F.col("number") == 1, F.ltrim("line", F.lit(BYTE_ORDER_MARK))).otherwise(F.col("line"))
    return records.select("file_name", (F.col("number") - 1).alias("line_no"), unmarked.alias("line"))
