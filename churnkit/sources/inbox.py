"""The scoring inbox: a listing of stored objects and the raw text lines of
those objects.

An object is valid when its name ends in '.csv' (any case) and its header,
the line with the smallest line number, names all 19 model features
(trimmed, case-insensitive). Records of valid objects bind their fields to
header names, so every header layout (reordered, relabelled, extra columns)
is read correctly in one pass.

Headers come from one grouped aggregate over the lines (``min_by`` with
partial aggregation), which is safe when one object holds a large share of
all lines. Lines then meet their object's header positions in a join whose
small side, one row per listed object, is broadcast only below a counted
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.csvtext import csv_fields
from churnkit.functions.text import WHITESPACE, clean_string, parse_float, parse_int
from churnkit.session import broadcast_if_small
from churnkit.spec import DEFAULT_SPEC, ChurnSpec

_HEADER_COLUMNS = ("customer_id", "churn_label")


def header_key(c):
    """Header names compare trimmed (a trailing CR included) and lower-cased."""
    return F.lower(F.btrim(c, F.lit(WHITESPACE)))


def file_headers(lines: DataFrame, objects: int | None = None) -> DataFrame:
    """Per object with lines: header line, its line number and line count.

    The smallest line number and the count come from a hash aggregate over
    the narrow (file_name, line_no) columns; the header text is then picked
    out by joining back on (file_name, line_no), so the line text is never
    sorted or shuffled. ``objects`` bounds the number of objects (a count of
    the listing) and lets the small side be broadcast.
    """
    stats = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.count(F.lit(1)).alias("line_count"),
    )
    if objects is not None:
        stats = broadcast_if_small(stats, objects)
    firsts = lines.select("file_name", F.col("line_no").alias("header_line_no"), "line").join(
        stats, ["file_name", "header_line_no"]
    )
    return firsts.groupBy("file_name", "header_line_no", "line_count").agg(F.min("line").alias("header"))


def input_manifest(files: DataFrame, lines: DataFrame, spec: ChurnSpec = DEFAULT_SPEC,
                   objects: int | None = None) -> DataFrame:
    """One row per listed object: is_csv, header_fields, missing_columns (the
    required features absent from the header, in feature order, as written
    in headers), valid, plus landed_at, header names, header line number and
    line count for later stages."""
    required = [spec.header_name(f) for f in spec.features]
    heads = file_headers(lines, objects)
    m = files.select("file_name", "landed_at").join(heads, "file_name", "left")
    names = F.transform(csv_fields(F.col("header")), header_key)
    m = m.withColumn("header_names", F.when(F.col("header").isNotNull(), names))
    missing = F.filter(
        F.array(*[F.lit(r) for r in required]),
        lambda r: F.coalesce(~F.array_contains(F.col("header_names"), F.lower(r)), F.lit(True)),
    )
    is_csv = F.lower(F.col("file_name")).endswith(".csv")
    return m.select(
        "file_name",
        is_csv.alias("is_csv"),
        F.when(F.col("header_names").isNotNull(), F.size("header_names")).cast("int").alias("header_fields"),
        missing.alias("missing_columns"),
        (is_csv & (F.size(missing) == 0)).alias("valid"),
        "landed_at",
        "header_names",
        "header_line_no",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
    )


def header_layouts(manifest: DataFrame) -> DataFrame:
    """Valid objects grouped by header layout (names joined by ','): files,
    lines after the header, and whether label and key columns are named."""
    valid = manifest.where("valid")
    layout = F.array_join(F.col("header_names"), ",")
    return valid.groupBy(layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("line_count") - 1).cast("bigint").alias("lines"),
        F.first(F.array_contains("header_names", "churn label")).alias("has_label"),
        F.first(F.array_contains("header_names", "customerid")).alias("has_key"),
    )


def typed_scoring_rows(manifest: DataFrame, lines: DataFrame, spec: ChurnSpec = DEFAULT_SPEC,
                       valid_files: int | None = None) -> DataFrame:
    """Records of valid objects: one row per line after the header that is
    not blank, fields bound by header name and typed.

    Strings are trimmed with blanks null; tenure is an int from whole-number
    text; charges are floats from decimal text, 'NaN' or 'Infinity'.
    ``valid_files`` (a count of the manifest's valid rows, when known) lets
    the header side be broadcast.
    """
    wanted = [spec.key, spec.label] + list(spec.features)
    positions = manifest.where("valid").select(
        "file_name",
        "header_line_no",
        *[
            F.array_position(F.col("header_names"), spec.header_name(c).lower()).cast("int").alias(f"__p_{c}")
            for c in wanted
        ],
    )
    if valid_files is not None:
        positions = broadcast_if_small(positions, valid_files)
    recs = lines.join(positions, "file_name").where(F.col("line_no") > F.col("header_line_no"))
    recs = recs.where(F.ltrim(F.col("line"), F.lit(WHITESPACE)) != "")
    recs = recs.select("*", csv_fields(F.col("line")).alias("__f"))

    def field(c):
        p = F.col(f"__p_{c}")
        return clean_string(F.when(p > 0, F.try_element_at(F.col("__f"), p)))

    cols = [F.col("file_name"), F.col("line_no")]
    for c in wanted:
        v = field(c)
        if c == "tenure_months":
            v = parse_int(v)
        elif c in spec.numeric:
            v = parse_float(v, "float")
        cols.append(v.alias(c))
    return recs.select(*cols)


def read_inbox_lines(spark, path: str, pattern: str = "*") -> DataFrame:
    """Text lines of stored inbox objects: file_name, line_no (0-based
    position in the file) and line.

    Files are read in splits, so a large object is parsed by many tasks. A
    line's number is the count of lines in the earlier splits of its file
    plus its position inside its split: ids from
    ``monotonically_increasing_id`` are consecutive inside a split, and a
    small table of per-split counts (one row per split) gives the offsets.
    No task ever holds a whole file.
    """
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    before = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return raw.join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__offset") + F.col("__id") - F.col("__first")).alias("line_no"), "line"
    )
