"""Evaluation of classifiers: confusion table, the named multiclass metrics,
per-class report, exact ranking areas and the promotion gate.

Every metric derives from one grouped count of (label, prediction) pairs, so
scoring data is read once however many metrics are asked for.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Metric names accepted by the evaluation, in report order.
BY_LABEL_METRICS = (
    "precisionByLabel",
    "recallByLabel",
    "truePositiveRateByLabel",
    "falsePositiveRateByLabel",
    "fMeasureByLabel",
)
WEIGHTED_METRICS = (
    "weightedPrecision",
    "weightedRecall",
    "weightedTruePositiveRate",
    "weightedFalsePositiveRate",
    "weightedFMeasure",
    "f1",
)
METRICS = BY_LABEL_METRICS + WEIGHTED_METRICS


def confusion(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """(label, prediction, rows) for every pair that occurs."""
    return scored.groupBy(
        F.col(label_col).cast("double").alias("label"), F.col(prediction_col).cast("double").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def class_stats(conf: DataFrame) -> DataFrame:
    """Per class occurring as label or prediction: support n, predicted count,
    true positives, N, and precision, recall, false-positive rate and F1.

    Divisions by zero give null, except precision of a class never predicted
    and F1 when precision plus recall is 0, which are 0.
    """
    # Each confusion cell counts once for its true class and once for its
    # predicted class; one grouped sum then gives every per-class count.
    cells = conf.select(
        F.explode(
            F.array(
                F.struct(F.col("label").alias("cls"), F.col("rows").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                         F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0).alias("tp")),
                F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("rows").alias("predicted"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("c")
    ).select("c.*")
    per_class = cells.groupBy("cls").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"),
    )
    # The class table has one row per class: a window over all of it is small.
    stats = per_class.withColumn("n_total", F.sum("support").over(Window.partitionBy()).cast("bigint"))
    precision = F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("support"))
    fpr = F.try_divide((F.col("predicted") - F.col("tp")).cast("double"), F.col("n_total") - F.col("support"))
    stats = stats.select("*", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return stats.withColumn("f1", f1)


def class_report(conf: DataFrame) -> DataFrame:
    """Per true class: support, predicted count, precision, recall and F1."""
    return class_stats(conf).where(F.col("support") > 0).select(
        F.col("cls").alias("label"), "support", "predicted", "precision", "recall", "f1"
    )


def metrics(conf: DataFrame, by_label: float = 0.0) -> DataFrame:
    """The eleven named metrics as (metric, value) rows.

    ``ByLabel`` values are for class ``by_label``; weighted values sum the
    per-class value times n(c)/N over the true classes. weightedRecall equals
    accuracy. A value needing a division by zero is null.
    """
    stats = class_stats(conf)
    true_class = F.col("support") > 0
    weight = F.col("support") / F.col("n_total")

    def weighted(c):
        # Over true classes only; null when any of their values is null.
        nulls = F.count_if(true_class & F.col(c).isNull())
        return F.when(nulls > 0, F.lit(None)).otherwise(F.sum(F.when(true_class, F.col(c) * weight)))

    mine = F.col("cls") == F.lit(by_label)
    # One aggregate over the class table; a class that never occurs gives
    # nulls for its ByLabel values.
    wide = stats.agg(
        weighted("precision").alias("weightedPrecision"),
        weighted("recall").alias("weightedRecall"),
        weighted("fpr").alias("weightedFalsePositiveRate"),
        weighted("f1").alias("weightedFMeasure"),
        F.max(F.when(mine, F.col("precision"))).alias("precisionByLabel"),
        F.max(F.when(mine, F.col("recall"))).alias("recallByLabel"),
        F.max(F.when(mine, F.col("fpr"))).alias("falsePositiveRateByLabel"),
        F.max(F.when(mine, F.col("f1"))).alias("fMeasureByLabel"),
    )
    values = {
        "precisionByLabel": "precisionByLabel",
        "recallByLabel": "recallByLabel",
        "truePositiveRateByLabel": "recallByLabel",
        "falsePositiveRateByLabel": "falsePositiveRateByLabel",
        "fMeasureByLabel": "fMeasureByLabel",
        "weightedPrecision": "weightedPrecision",
        "weightedRecall": "weightedRecall",
        "weightedTruePositiveRate": "weightedRecall",
        "weightedFalsePositiveRate": "weightedFalsePositiveRate",
        "weightedFMeasure": "weightedFMeasure",
        "f1": "weightedFMeasure",
    }
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(src).cast("double").alias("value")) for m, src in values.items()]
    )
    return wide.select(F.inline(rows))


def metric(conf: DataFrame, name: str, by_label: float = 0.0) -> DataFrame:
    """One named metric as a one-row (metric, value) DataFrame."""
    if name not in METRICS and name != "accuracy":
        raise ValueError(f"unknown metric {name!r}; expected one of {METRICS + ('accuracy',)}")
    wanted = "weightedRecall" if name == "accuracy" else name
    return metrics(conf, by_label).where(F.col("metric") == wanted).select(F.lit(name).alias("metric"), "value")


def weighted_recall(conf: DataFrame) -> DataFrame:
    """One row: 'weightedRecall', its value (the share predicted right, null
    without rows) and the number of rows."""
    return conf.agg(
        F.lit("weightedRecall").alias("metric"),
        F.try_divide(
            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).cast("double"),
            F.sum("rows"),
        ).alias("value"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def ranking_metrics(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Exact areas under the ROC and precision-recall curves (no binning).

    Uses Spark's distributed curve computation (sorted scores, per-partition
    cumulative counts) with ``numBins=0``; tied scores move together. Rows
    without a score count in the totals and reach no threshold. The areas are
    null when a class is absent.
    """
    data = scored.select(F.col(label_col).cast("double").alias("label"), F.col(score_col).cast("double").alias("score"))
    counts = data.agg(
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("positives"),
        F.count_if(F.col("label") == 0.0).cast("bigint").alias("negatives"),
        F.count("score").alias("scored"),
        F.count_if((F.col("label") == 1.0) & F.col("score").isNotNull()).alias("found"),
    ).first()
    pos, neg = counts["positives"], counts["negatives"]
    roc = pr = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
        ranked = data.fillna(float("-inf"), ["score"])
        roc = ev.setMetricName("areaUnderROC").evaluate(ranked)
        pr = ev.setMetricName("areaUnderPR").evaluate(ranked)
        if counts["scored"] < pos + neg:
            # The curve ends at the lowest score; take off the step to the unscored rows.
            recall, precision = counts["found"] / pos, counts["found"] / max(1, counts["scored"])
            pr -= (1 - recall) * (precision + pos / (pos + neg)) / 2
    return scored.sparkSession.createDataFrame(
        [(roc, pr, pos or 0, neg or 0)],
        "area_under_roc double, area_under_pr double, positives bigint, negatives bigint",
    )


def promotion_gate(scores: DataFrame, min_gain: float = 0.20) -> DataFrame:
    """Add ``gain`` and ``accepted`` to rows with challenger_score and
    champion_score: accepted when there is no champion or the gain, rounded
    to 12 decimals, is at least ``min_gain`` (so 0.7 - 0.5 passes 0.20)."""
    gain = F.round(F.col("challenger_score") - F.col("champion_score"), 12)
    return scores.withColumn("gain", gain).withColumn(
        "accepted", F.when(F.col("champion_score").isNull(), F.lit(True)).otherwise(F.col("gain") >= F.lit(min_gain))
    )
