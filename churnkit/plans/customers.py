"""The current-customer table and retention scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.text import clean_strings
from churnkit.operators import features as fe
from churnkit.operators import model as mo
from churnkit.operators.merge import history_table, latest_table
from churnkit.plans.modeling import champion
from churnkit.plans.profiling import SPEC, clean_collection, raw_collection
from churnkit.plans.workspace import MODEL_NAME, Workspace
from churnkit.sources import collection as co
from churnkit.sources.collection import COLLECTION_SCHEMA
from churnkit.sources.model_store import ModelStore

COLLECTION = "subscriber_records"

RETENTION_RUN = "main"
TRACKED = [SPEC.label, *SPEC.categorical]


def merge_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean documents into the current-customer table; the most
    recently written document of each customer wins (ties: greatest id)."""
    ws = Workspace(spark, data_dir)
    table = latest_table(spark, ws.lasting_folder("current-customers", COLLECTION) + "/table", SPEC.key, [SPEC.written_at, SPEC.doc_id])
    documents = clean_strings(raw_collection(spark, data_dir))  # the merge drops copies
    return table.merge(documents, ws.signature(COLLECTION)).select(*COLLECTION_SCHEMA.names)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's services, contract and churn status over time, one row
    for each period in which none of them changed."""
    ws = Workspace(spark, data_dir)
    table = history_table(spark, ws.lasting_folder("customer-history", COLLECTION) + "/table", SPEC.key, (SPEC.written_at, SPEC.doc_id), TRACKED)
    documents = clean_collection(spark, data_dir, [SPEC.key, SPEC.written_at, *TRACKED])
    periods = table.merge(documents, ws.signature(COLLECTION))
    return periods.select(SPEC.key, "period", "valid_from", "valid_to", F.size("records").cast("bigint").alias("documents"), *TRACKED)


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every current customer the newest model can
    score, written under the run id and read back."""
    ws = Workspace(spark, data_dir)
    model = champion(spark, data_dir)
    current = merge_customer_snapshot(spark, data_dir)
    typed = co.typed_training_view(current, SPEC)
    scored = mo.score(model, fe.scorable(mo.encoding_of(model, SPEC), typed, finite=False), [SPEC.key], SPEC)
    path = ws.path("retention_scores")
    (
        scored.withColumn("run_id", F.lit(RETENTION_RUN))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    return spark.read.parquet(path).where(F.col("run_id") == RETENTION_RUN).select(SPEC.key, "probability", "predicted_label")


def rollback_effect(customers: DataFrame, store: ModelStore, pinned: int) -> DataFrame:
    """Predictions of ``customers`` by version ``pinned`` beside those of the
    newest version, for all whom both can score. Fails, and scores nobody, if
    the store lacks the pinned version."""
    chosen, newest = store.latest(MODEL_NAME, pinned), store.latest(MODEL_NAME)
    if chosen is None:
        raise ValueError(f"{MODEL_NAME} has no version {pinned}")
    typed = co.typed_training_view(customers, SPEC)

    def scores(version: tuple, name: str) -> DataFrame:
        model = store.load(version[1])
        scored = mo.score(model, fe.scorable(mo.encoding_of(model, SPEC), typed, finite=False), [SPEC.key], SPEC)
        return scored.withColumnsRenamed({"probability": f"{name}_probability", "predicted_label": f"{name}_label"})

    both = scores(chosen, "pinned").join(scores(newest, "newest"), SPEC.key)
    changed = F.col("pinned_label") != F.col("newest_label")
    return both.select(SPEC.key, "pinned_probability", "newest_probability", "pinned_label", "newest_label", changed.alias("changed"))


# -- DuckDB statements of what the jobs return --------------------------------

from churnkit.plans.profiling import CLEAN_DOCUMENTS_SQL

MERGE_CUSTOMER_SNAPSHOT_SQL = (
    f"SELECT * FROM ({CLEAN_DOCUMENTS_SQL}) WHERE customer_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY written_at DESC, _id DESC) = 1"
)
