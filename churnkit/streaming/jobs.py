"""Streaming jobs over a folder of input tables.

The input tables stand for landing zones: new Parquet files dropped into
the folder of a table are picked up by the next micro-batch. Queries run
with ``availableNow`` triggers, which process everything present and stop,
so a scheduled job and a test use the same code as a continuous one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.text import clean_strings
from churnkit.plans.modeling import champion
from churnkit.plans.scoring import PREDICTION_COLUMNS, BatchScoring, ScoringStore
from churnkit.plans.workspace import Workspace
from churnkit.session import broadcast_if_small
from churnkit.sources import inbox
from churnkit.sources.collection import COLLECTION_SCHEMA
from churnkit.spec import DEFAULT_SPEC

log = logging.getLogger("churnkit")

INBOX_FILES_SCHEMA = "file_name string, size_bytes bigint, landed_at timestamp"


def _stream(spark: SparkSession, ws: Workspace, table: str, schema) -> DataFrame:
    """The files of one table as a stream; new ones are picked up as they
    arrive."""
    return spark.readStream.schema(schema).parquet(ws.table_files(table))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large deduplication state off the JVM heap (RocksDB), unless the
    deployment chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the collection into the raw snapshot table, dropping repeated
    documents (same id), cleaning strings, never dropping late documents.

    Deduplication keeps every id seen in the state store (no watermark, so
    nothing counts as late); the Parquet sink with its checkpoint makes a
    restart neither lose nor repeat documents.
    """
    ws = Workspace(spark, data_dir)
    _use_rocksdb_state(spark)
    folder = ws.lasting_folder("stream-snapshot", "subscriber_records")
    sink = f"{folder}/documents"
    source = _stream(spark, ws, "subscriber_records", COLLECTION_SCHEMA)
    deduped = clean_strings(source).dropDuplicates([DEFAULT_SPEC.doc_id])
    q = (
        deduped.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(COLLECTION_SCHEMA).parquet(sink)


def _landed_objects(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Inbox objects as a stream in landing order; an object listed again is
    ignored (its name is remembered in the state store)."""
    _use_rocksdb_state(spark)
    return _stream(spark, ws, "inbox_files", INBOX_FILES_SCHEMA).dropDuplicates(["file_name"])


def stream_inbox_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbox object once, when it lands; invalid objects go to
    the failed list of their micro-batch."""
    ws = Workspace(spark, data_dir)
    folder = ws.lasting_folder("stream-manifest", "inbox_files")
    out, failed = f"{folder}/manifest", f"{folder}/failed"
    lines = ws.table("inbox_lines")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # used twice; the state is read once
        names = batch.select("file_name")
        manifest = inbox.input_manifest(batch, lines.join(names, "file_name", "left_semi"), DEFAULT_SPEC)
        manifest = manifest.select(
            "file_name", "landed_at", "is_csv", "header_fields", "missing_columns", "valid", F.lit(batch_id).alias("batch_id")
        )
        manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)
        spark_b = batch.sparkSession
        spark_b.read.parquet(out).where((F.col("batch_id") == batch_id) & ~F.col("valid")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(failed)
        batch.unpersist()

    q = (
        _landed_objects(spark, ws)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(out).drop("batch_id")


def stream_score_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, parse, reject and score each inbox object once, as it
    lands, with the newest model; each micro-batch commits its objects to
    the stream's ledger together with their predictions."""
    ws = Workspace(spark, data_dir)
    run_id = "stream"
    folder = ws.lasting_folder("stream-scoring", "inbox_files")
    scorer = BatchScoring(ws, run_id, champion(spark, data_dir), DEFAULT_SPEC, store_root=f"{folder}/scoring")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch-{batch_id}"
        batch = batch.persist()
        pending = scorer.score_pending(attempt, files=batch)
        scorer.commit(pending, attempt)
        batch.unpersist()

    q = (
        _landed_objects(spark, ws)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    st = ScoringStore(spark, f"{folder}/scoring")
    landed = ws.table("inbox_files").select("file_name", "landed_at")
    landed = broadcast_if_small(landed, landed.count())
    return st.predictions(run_id).select(*PREDICTION_COLUMNS).join(landed, "file_name", "left")
