"""Profiling of the customer collection: missing values, shapes, class
balance, parse failures, summaries and duplicates.

Every report is one aggregation pass (partial aggregates on the executors,
a small final merge), returned as a DataFrame with one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.text import SPECIAL_FLOAT_PATTERN, clean_string, is_decimal_text
from churnkit.session import broadcast_if_small
from churnkit.spec import DEFAULT_SPEC, ChurnSpec


def _q(name: str):
    return F.col(f"`{name}`")


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and nulls * 100 / rows (null for no rows).

    NaN is a value, not a missing one. All columns are counted in a single
    aggregate, then unpivoted to one row per column in table order.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_q(c).isNull()).cast("bigint").alias(f"__m{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    # The single aggregate row unpivots in table order; no sort is needed.
    stacked = wide.select(
        F.col("__rows").alias("total_row"),
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing_row")) for i, c in enumerate(names)]
            )
        ),
    )
    return stacked.select(
        "column_name",
        "total_row",
        "missing_row",
        F.try_divide(F.col("missing_row") * 100.0, F.col("total_row")).alias("missing_percentage"),
    )


def distinct_for_report(df: DataFrame, used) -> DataFrame:
    """Distinct rows of ``df`` for :func:`missing_report` and for what needs the
    values of the ``used`` columns only.

    Of every other column the report asks just whether a value is there, so it
    becomes true or null. A hash of those values keeps rows apart that differ
    in nothing else, and the shuffle carries eight bytes instead of them all.
    """
    others = [c for c in df.columns if c not in set(used)]
    there = {c: F.when(_q(c).isNotNull(), F.lit(True)) for c in others}
    hashed = df.withColumns({**there, "__others": F.xxhash64(*map(_q, others))}) if others else df
    return hashed.distinct().drop("__others")


def columns_to_drop(report: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, threshold: float | None = None) -> DataFrame:
    """Columns training drops: the fixed identifier and leak columns
    (reason 'fixed') and columns strictly above the missing threshold
    (reason 'missing'); a column exactly at the threshold stays."""
    limit = 100.0 * (spec.missing_threshold if threshold is None else threshold)
    fixed = F.col("column_name").isin(*spec.fixed_drop)
    listed = report.select(
        "column_name",
        F.when(fixed, "fixed").when(F.col("missing_percentage") > limit, "missing").alias("reason"),
        "missing_percentage",
    ).where(F.col("reason").isNotNull())
    # Fixed names absent from the table are still listed, without a percentage.
    absent = (
        report.sparkSession.createDataFrame([(c,) for c in spec.fixed_drop], "column_name string")
        .join(report.select("column_name"), "column_name", "left_anti")
        .select("column_name", F.lit("fixed").alias("reason"), F.lit(None).cast("double").alias("missing_percentage"))
    )
    return listed.unionByName(absent)


def drop_listed_columns(df: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Drop the columns named in ``to_drop`` (a small list that reaches the
    Spark driver); names that are absent are ignored."""
    names = {r["column_name"] for r in to_drop.select("column_name").collect()}
    return df.drop(*[c for c in df.columns if c in names])


def class_counts(df: DataFrame, stage: str, spec: ChurnSpec = DEFAULT_SPEC, other_as_null: bool = False) -> DataFrame:
    """Rows per label with each label's share and the truncated
    majority-to-minority ratio of the two classes, repeated on every row."""
    label = F.col(spec.label)
    if other_as_null:
        label = F.when(label.isin(spec.positive, spec.negative), label)
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(1))
    pos = F.sum(F.when(F.col("label") == spec.positive, F.col("rows")).otherwise(0)).over(w)
    neg = F.sum(F.when(F.col("label") == spec.negative, F.col("rows")).otherwise(0)).over(w)
    total = F.sum("rows").over(w)
    return counts.select(
        F.lit(stage).alias("stage"),
        "label",
        "rows",
        (F.col("rows") / total).alias("share"),
        F.when((pos > 0) & (neg > 0), F.floor(F.greatest(pos, neg) / F.least(pos, neg))).cast("bigint").alias("ratio"),
    )


def raw_schema_check(df: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, fail: bool = True) -> DataFrame:
    """Compare the table's columns with the declared source fields.

    status is 'ok', 'missing' (declared, absent) or 'extra' (present, not
    declared). With ``fail`` a missing declared column raises after the
    report is built, since no later stage could use the table.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for c in spec.declared:
        rows.append((c, "ok" if c in present else "missing", present.get(c)))
    for c, t in present.items():
        if c not in spec.declared:
            rows.append((c, "extra", t))
    missing = [r[0] for r in rows if r[1] == "missing"]
    if fail and missing:
        raise ValueError(f"declared columns missing from the collection: {missing}")
    return df.sparkSession.createDataFrame(rows, "column_name string, status string, observed_type string")


def numeric_parse_failures(docs: DataFrame) -> DataFrame:
    """Numeric fields whose values cannot be used as numbers, by column and
    value: charge text that is not a decimal, 'NaN' or 'Infinity', and NaN
    monthly charges. Nulls are missing values, not failures."""
    tc = F.col("total_charges")
    tc_fail = tc.isNotNull() & ~(is_decimal_text(tc) | tc.rlike(SPECIAL_FLOAT_PATTERN))
    mc = F.col("monthly_charges")
    mc_fail = mc.isNotNull() & F.isnan(mc)
    failures = docs.select(
        F.explode(
            F.array(
                F.when(tc_fail, F.struct(F.lit("total_charges").alias("column_name"), tc.alias("value"))),
                F.when(mc_fail, F.struct(F.lit("monthly_charges").alias("column_name"), F.lit("NaN").alias("value"))),
            )
        ).alias("f")
    ).where(F.col("f").isNotNull())
    return failures.groupBy("f.column_name", "f.value").agg(F.count(F.lit(1)).alias("documents"))


def numeric_summary(df: DataFrame, columns) -> DataFrame:
    """Per numeric column: present (non-null, non-NaN), null and NaN counts,
    and mean, sample deviation, minimum and maximum of the present values."""
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        good = F.when(v.isNotNull() & ~F.isnan(v), v)
        parts += [
            F.count(good).alias(f"{c}__present"),
            F.count_if(v.isNull()).cast("bigint").alias(f"{c}__nulls"),
            F.count_if(F.isnan(v)).cast("bigint").alias(f"{c}__nans"),
            F.avg(good).alias(f"{c}__mean"),
            F.stddev_samp(good).alias(f"{c}__stddev"),
            F.min(good).alias(f"{c}__min"),
            F.max(good).alias(f"{c}__max"),
        ]
    wide = df.agg(*parts)
    stats = ("present", "nulls", "nans", "mean", "stddev", "min", "max")
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
            for c in columns
        ]
    )
    out = wide.select(F.inline(rows))
    # A sample deviation needs two values; Spark already gives null for fewer.
    return out.select("feature", "present", "nulls", "nans", "mean", "stddev", "min", "max")


def churn_rate_by_category(docs: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Churn rate for every value (null included) of every categorical."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in spec.categorical])
    exploded = docs.select(F.inline(pairs), (F.col(spec.label) == spec.positive).alias("churned"))
    return exploded.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("churned").cast("bigint").alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


def churn_rate_by_band(docs: DataFrame, numeric: str, width: int, by: str, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Customers, churners and churn rate per band of ``numeric`` (bands of
    ``width`` starting at multiples of it; null values form their own band)
    and value of ``by``."""
    band = (F.floor(F.col(numeric) / width) * width).cast("bigint")
    return docs.groupBy(band.alias("band_start"), F.col(by)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(spec.label) == spec.positive).cast("bigint").alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


def duplicate_documents(raw: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Customers stored more than once.

    ``varies`` compares the minimum and the maximum of the document content
    (every column but id and write time) per customer: two documents differ
    exactly when these differ. Both are partial aggregates, so one customer
    with a huge share of the rows never gathers its rows in one task.
    """
    content = [c for c in raw.columns if c not in (spec.doc_id, spec.written_at)]
    body = F.struct(*[_q(c) for c in content])
    agg = raw.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.doc_id).alias("documents"),
        F.max(spec.written_at).alias("latest_written_at"),
        F.min(body).alias("__lo"),
        F.max(body).alias("__hi"),
    )
    return agg.where(F.col("rows") > 1).select(
        spec.key,
        "rows",
        "documents",
        (F.col("rows") - F.col("documents")).alias("repeated_rows"),
        "latest_written_at",
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("varies"),
    )


def label_quarantine(raw: DataFrame, spec: ChurnSpec = DEFAULT_SPEC) -> DataFrame:
    """Documents (one per id) whose trimmed label is not exactly one of the
    two classes, null included, with the raw label kept for review."""
    label = clean_string(F.col(spec.label))
    bad = label.isNull() | ~label.isin(spec.positive, spec.negative)
    return raw.where(bad).select(spec.doc_id, spec.key, spec.label).distinct()


def charge_quantiles(df: DataFrame, columns, probabilities, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per column (relative rank error 1/accuracy),
    from Spark's mergeable quantile sketch; NaN and null values are skipped."""
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        good = F.when(v.isNotNull() & ~F.isnan(v), v)
        parts += [
            F.percentile_approx(good, list(probabilities), accuracy).alias(f"{c}__q"),
            F.count(good).alias(f"{c}__n"),
        ]
    wide = df.agg(*parts)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col(f"{c}__q").alias("value")).alias("pv"),
                F.col(f"{c}__n").alias("values"),
            )
            for c in columns
        ]
    )
    out = wide.select(F.inline(rows)).select("feature", F.explode("pv").alias("x"), "values")
    return out.select("feature", F.col("x.p").alias("p"), F.col("x.value").alias("value"), "values")


def late_documents(raw: DataFrame, spec: ChurnSpec = DEFAULT_SPEC, block_rows: int = 1_000_000,
                   max_lag_hours: float = 24.0) -> DataFrame:
    """Documents that arrived more than a day behind documents stored before
    them (stored order: file path, then row position in the file).

    The running maximum of the write time is computed without a global
    single-task window: rows are cut into blocks of ``block_rows`` stored
    rows; a small table of block maxima gives each block the maximum of all
    earlier blocks, and a window inside each block (bounded size) finishes
    the prefix. Only the first stored row of each document is reported.
    """
    rows = raw.select(
        spec.doc_id,
        spec.key,
        spec.written_at,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    ).withColumn("__block", F.floor(F.col("__row") / block_rows))
    blocks = rows.groupBy("__file", "__block").agg(F.max(spec.written_at).alias("__bmax")).persist()
    n_blocks = blocks.count()
    order = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    before_blocks = blocks.select("__file", "__block", F.max("__bmax").over(order).alias("__prior"))
    # One row per block of a million stored rows: broadcast while that count
    # allows, else a shuffle join on (file, block).
    before_blocks = broadcast_if_small(before_blocks, n_blocks)
    within = Window.partitionBy("__file", "__block").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("__inblock", F.max(spec.written_at).over(within))
    joined = ranked.join(before_blocks, ["__file", "__block"])
    lead = F.greatest(F.col("__prior"), F.col("__inblock"))
    # First stored row of each document: a grouped minimum (partial
    # aggregation, so many copies of one document cost nothing extra), then
    # a join on the exact position, whose keys are unique.
    firsts = rows.groupBy(spec.doc_id).agg(F.min(F.struct("__file", "__row")).alias("__pos")).select(
        spec.doc_id, F.col("__pos.__file").alias("__file"), F.col("__pos.__row").alias("__row")
    )
    out = (
        joined.join(firsts, [spec.doc_id, "__file", "__row"], "left_semi")
        .withColumn("lead_written_at", lead)
        .withColumn("lag_hours", (F.unix_micros(F.col("lead_written_at")) - F.unix_micros(F.col(spec.written_at))) / 3.6e9)
        .where(F.col("lag_hours") > max_lag_hours)
    )
    return out.select(spec.doc_id, spec.key, spec.written_at, "lead_written_at", "lag_hours")
