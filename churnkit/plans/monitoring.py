"""Reports that watch the live model: what its input looks like by week, and
what became of the customers it scored."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import features as fe
from churnkit.operators.running import ordered_blocks, running_totals
from churnkit.plans import scoring
from churnkit.plans.preparation import main_run
from churnkit.plans.profiling import SPEC, clean_collection, typed_training_view
from churnkit.plans.workspace import Workspace
from churnkit.session import broadcast_if_small

WEEK_SECONDS = 7 * 86400
FIRST_MONDAY = 4 * 86400  # 1970-01-05, in seconds since 1970


def week_of(moment: Column) -> Column:
    """Monday (UTC) of the week of a timestamp, in any session time zone."""
    weeks = F.floor((F.unix_seconds(moment) - FIRST_MONDAY) / WEEK_SECONDS)
    return F.date_add(F.lit("1970-01-05").cast("date"), (weeks * 7).cast("int"))


def _landings(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = Workspace(spark, data_dir).table("inbox_files").select("file_name", "landed_at")
    return broadcast_if_small(listing, listing.count())


def drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each landing week's records whose value of a categorical
    feature the fitted vocabulary lacks. Nulls count as records, never as
    unseen. Records are counted per file before files are put into weeks."""
    encoding = main_run(spark, data_dir).encoding()
    per_file = fe.mark_unseen(encoding, scoring.typed_scoring_rows(spark, data_dir)).groupBy("file_name").agg(
        F.count("*").alias("records"), *[F.count_if(fe.is_unseen(encoding, c)).alias(c) for c in SPEC.categorical]
    )
    per_week = per_file.join(_landings(spark, data_dir), "file_name").groupBy(week_of(F.col("landed_at")).alias("week")).agg(
        F.sum("records").alias("records"), *[F.sum(c).alias(c) for c in SPEC.categorical]
    )
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("unseen")) for c in SPEC.categorical])
    return per_week.select("week", "records", F.inline(features)).select(
        "week", "feature", "records", "unseen", (F.col("unseen") / F.col("records")).alias("unseen_share")
    )


def _value_counts(rows: DataFrame, side: list[str]) -> DataFrame:
    """How often each feature has each value: ``text`` for a categorical,
    ``number`` for a numeric one. Nulls and NaN are no values."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), number.alias("number")) for c in SPEC.categorical]
    cells += [F.struct(F.lit(c).alias("feature"), text.alias("text"), F.col(c).cast("double").alias("number")) for c in SPEC.numeric]
    values = rows.select(*side, F.inline(F.array(*cells))).where("text is not null or (number is not null and not isnan(number))")
    return values.groupBy(*side, "feature", "text", "number").agg(F.count("*").alias("rows"))


def distribution_shift(seen: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """How far each ``week``'s values in ``seen`` have moved from ``known``.

    Returns ``week, feature, present`` (values in the week) and ``shift``, from 0
    to 1: half the summed differences of the shares for a categorical feature,
    and the greatest difference of the running shares for a numeric one. Null if
    either side has no values. Running shares are taken over sorted blocks, kept
    in ``folder``, so no task holds all values of a feature.
    """
    week = _value_counts(seen, ["week"])
    base = _value_counts(known, []).withColumnRenamed("rows", "known_rows")
    present = week.groupBy("week", "feature").agg(F.sum("rows").alias("present"))
    totals = F.broadcast(base.groupBy("feature").agg(F.sum("known_rows").alias("known")))  # one row for each feature

    share, known_share = F.col("rows") / F.col("present"), F.coalesce("known_rows", F.lit(0)) / F.col("known")
    texts = week.where("text is not null").join(base.drop("number"), ["feature", "text"], "left").join(present, ["week", "feature"]).join(totals, "feature")
    missing = (F.max("known") - F.coalesce(F.sum("known_rows"), F.lit(0))) / F.max("known")
    by_text = texts.groupBy("week", "feature").agg(((F.sum(F.abs(share - known_share)) + missing) / 2).alias("shift"))

    add = F.sum, Column.__add__
    points = base.where("number is not null").select("feature", "number", "known_rows").unionByName(
        week.where("number is not null").select("feature", "number", F.lit(0).cast("bigint").alias("known_rows"))
    ).groupBy("feature", "number").agg(F.sum("known_rows").alias("known_rows"))
    points = running_totals(ordered_blocks(points, ["feature", "number"], f"{folder}/known"), "feature", {"known_up_to": (F.col("known_rows"), *add)})
    weekly = week.where("number is not null").select(F.concat_ws(" ", "week", "feature").alias("side"), "week", "feature", "number", "rows")
    weekly = running_totals(ordered_blocks(weekly, ["side", "number"], f"{folder}/seen"), "side", {"up_to": (F.col("rows"), *add)})
    numbers = weekly.drop("block", "row").join(points.drop("block", "row"), ["feature", "number"]).join(present, ["week", "feature"]).join(totals, "feature")
    # Between two values of the week only the known share grows, so the greatest
    # difference is at one of the week's values or just before it.
    at = F.abs(F.col("up_to") / F.col("present") - F.col("known_up_to") / F.col("known"))
    before = F.abs((F.col("up_to") - F.col("rows")) / F.col("present") - (F.col("known_up_to") - F.col("known_rows")) / F.col("known"))
    by_number = numbers.groupBy("week", "feature").agg(F.max(F.greatest(at, before)).alias("shift"))

    every = seen.select("week").distinct().select("week", F.explode(F.array(*map(F.lit, SPEC.features))).alias("feature"))
    found = every.join(present, ["week", "feature"], "left").join(by_text.unionByName(by_number), ["week", "feature"], "left")
    return found.select("week", "feature", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"), "shift")


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the inbox records' values have moved from those of the training
    collection, by landing week and feature."""
    records = scoring.typed_scoring_rows(spark, data_dir).join(_landings(spark, data_dir), "file_name")
    seen = records.select(week_of(F.col("landed_at")).alias("week"), *SPEC.features)
    folder = Workspace(spark, data_dir).path("shift", uuid.uuid4().hex)
    return distribution_shift(seen, typed_training_view(spark, data_dir), folder)


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction of a known customer with what the collection
    says of that customer later.

    The outcome is the customer's last labelled document (ties: greatest id),
    if it was written after the scored file landed; otherwise its columns are
    null. Each customer's last document is chosen before the join, so the join
    adds no rows.
    """
    scored = scoring.batch_score(spark, data_dir).where("customer_id is not null").join(_landings(spark, data_dir), "file_name")
    documents = clean_collection(spark, data_dir, [SPEC.key, SPEC.written_at, SPEC.label])
    last = (
        documents.where(F.col(SPEC.label).isin(SPEC.positive, SPEC.negative) & F.col(SPEC.key).isNotNull())
        .groupBy(F.col(SPEC.key).alias("customer_id"))
        .agg(F.max(F.struct(F.col(SPEC.written_at).alias("at"), F.col(SPEC.doc_id).alias("id"), F.col(SPEC.label).alias("label"))).alias("last"))
    )
    later = F.col("last.at") > F.col("landed_at")
    return scored.join(last, "customer_id", "left").select(
        "file_name", "line_no", "customer_id", "landed_at", "probability", "predicted_label",
        F.when(later, F.col("last.id")).alias("outcome_id"),
        F.when(later, F.col("last.at")).alias("outcome_at"),
        F.when(later, F.col("last.label")).alias("churn_label"),
        F.when(later, F.col("predicted_label") == F.col("last.label")).alias("correct"),
    )
