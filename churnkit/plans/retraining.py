"""Monthly retraining, replayed over the collection's history."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import evaluate as ev
from churnkit.operators import features as fe
from churnkit.operators import model as mo
from churnkit.plans.preparation import MAIN_RUN, main_run
from churnkit.plans.profiling import SPEC, clean_collection, typed_training_view
from churnkit.plans.workspace import Workspace
from churnkit.session import path_exists
from churnkit.sources import collection as co

MONTHS = tuple(date(2026, month, 1) for month in range(2, 7))
GATE_SCHEMA = "month date, train_rows bigint, test_rows bigint, champion_month date, challenger_score double, champion_score double"


def start_of(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def next_month(day: date) -> date:
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def share_right(model: PipelineModel, rows: DataFrame, count: int) -> float:
    """Share of the ``count`` labelled ``rows`` that the model predicts right.
    Rows with a category that it never saw count as wrong."""
    known = fe.scorable(mo.encoding_of(model, SPEC), rows, finite=False)
    scored = mo.score(model, known, [SPEC.label], SPEC)
    return scored.where(F.col("predicted_label") == F.col(SPEC.label)).count() / count


def with_dates(rows: DataFrame, written: DataFrame, on: str) -> DataFrame:
    """``rows`` joined with the dates in ``written``. Both grow with the
    collection, so neither is broadcast, however small its files look."""
    return rows.join(written.hint("merge"), on)


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, a model trained on everything written before it, gated
    against the champion of that time.

    Both are tested on the customers who are new that month, whom neither can
    have seen. An accepted model is saved and loaded back as the champion of
    the months that follow. A stopped replay goes on with the first month that
    has no stored result.
    """
    ws = Workspace(spark, data_dir)
    folder = f"{ws.run_dir(MAIN_RUN, ws.signature('subscriber_records'))}/monthly"
    run = main_run(spark, data_dir)
    spec = run.kept_spec
    written = clean_collection(spark, data_dir, [SPEC.key, SPEC.written_at]).select(SPEC.doc_id, SPEC.key, SPEC.written_at)
    since = written.groupBy(SPEC.key).agg(F.min(SPEC.written_at).alias("since"))
    documents = written.drop(SPEC.key)
    training = with_dates(co.complete_cases(run.prepared(), spec.model_columns), documents, SPEC.doc_id).persist()
    labelled = typed_training_view(spark, data_dir).where(F.col(SPEC.label).isin(SPEC.positive, SPEC.negative))
    testing = with_dates(with_dates(co.complete_cases(labelled, SPEC.model_columns), documents, SPEC.doc_id), since, SPEC.key).persist()

    champion_month = None
    for month in MONTHS:
        path = f"{folder}/{month}"
        if not path_exists(spark, f"{path}/gate/_SUCCESS"):
            begin, end = F.lit(start_of(month)), F.lit(start_of(next_month(month)))
            rows = training.where(F.col(SPEC.written_at) < begin)
            tests = testing.where((F.col(SPEC.written_at) >= begin) & (F.col(SPEC.written_at) < end) & (F.col("since") >= begin))
            counts = {r[0]: r[1] for r in rows.groupBy(SPEC.label).count().collect()}
            n_tests, challenger, champion = tests.count(), None, None
            if n_tests and len(counts) == 2:
                encoding = fe.fit_encoding(rows, spec)
                table = fe.encode(encoding, rows).select(fe.LABEL_INDEX, fe.features_array().alias(fe.FEATURES))
                model = mo.compose(encoding, mo.train_trees(table, spec))
                model.write().overwrite().save(f"{path}/model")
                challenger = share_right(model, tests, n_tests)
                if champion_month:
                    champion = share_right(mo.load_model(spark, f"{folder}/{champion_month}/model"), tests, n_tests)
            result = spark.createDataFrame([(month, sum(counts.values()), n_tests, champion_month, challenger, champion)], GATE_SCHEMA)
            gated = ev.promotion_gate(result, SPEC.min_gain)
            tested = F.col("challenger_score").isNotNull()
            gated.withColumn("accepted", tested & F.col("accepted")).coalesce(1).write.mode("overwrite").parquet(f"{path}/gate")
        if spark.read.parquet(f"{path}/gate").first()["accepted"]:
            champion_month = month
    training.unpersist()
    testing.unpersist()
    return spark.read.parquet(*[f"{folder}/{month}/gate" for month in MONTHS])
