"""Scoring of uploaded CSV files, straight from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.plans.modeling import champion_version
from churnkit.plans.scoring import MAIN_SCORING_RUN, BatchScoring
from churnkit.plans.workspace import Workspace
from churnkit.session import broadcast_if_small
from churnkit.sources import csvrecords, inbox
from churnkit.spec import DEFAULT_SPEC


class StoredFileScoring(BatchScoring):
    """A scoring run over whole CSV files instead of the inbox's lines.

    Files are known by id and name, so that a name may be uploaded again. Every
    attempt stores the files that the ledger lacks, splits them into records and
    scores these like inbox records; ``line_no`` is the record's number.
    """

    def files(self) -> DataFrame:
        return self.ws.table("stored_files").select(F.concat_ws("/", "object_id", "file_name").alias("file_name"), "landed_at")

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.split_path)

    def score_pending(self, attempt: str, files: DataFrame | None = None) -> DataFrame:
        listed = self.files() if files is None else files
        new = listed.join(self.store.current_ledger(), "file_name", "left_anti").select("file_name")
        content = self.ws.table("stored_files").select(F.concat_ws("/", "object_id", "file_name").alias("file_name"), "content")
        folder = f"{self.store.root}/files/{self.run_id}/{attempt}"
        self.split_path, self.unclosed_path = f"{folder}/records", f"{folder}/unclosed"
        if not new.isEmpty():
            csvrecords.store_files(content.join(broadcast_if_small(new, new.count()), "file_name", "left_semi"), f"{folder}/stored")
            lines = csvrecords.read_lines(self.spark, f"{folder}/stored")
            csvrecords.split_records(lines).write.parquet(self.split_path)
            csvrecords.unclosed_files(lines).write.parquet(self.unclosed_path)
        return super().score_pending(attempt, listed)

    def manifest(self, files: DataFrame | None = None) -> DataFrame:
        """The manifest of ``files``; those that end inside a quoted field are
        not valid."""
        listed = self.files() if files is None else files
        count = listed.count()
        if not count:
            return inbox.input_manifest(listed, self.spark.createDataFrame([], "file_name string, line_no bigint, line string"), self.spec, 0)
        unclosed = self.spark.read.parquet(self.unclosed_path).withColumn("unclosed", F.lit(True))
        found = inbox.input_manifest(listed, self.lines(), self.spec, count).join(unclosed, "file_name", "left")
        return found.withColumn("valid", F.col("valid") & F.col("unclosed").isNull()).drop("unclosed")


def score_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every uploaded file that no earlier run has read, and return each
    record of all valid files with its probability or the reason why it has
    none."""
    ws = Workspace(spark, data_dir)
    version, model = champion_version(spark, data_dir)
    run = StoredFileScoring(ws, MAIN_SCORING_RUN, model, DEFAULT_SPEC, store_root=ws.path("stored_files", f"version-{version}"))
    run.run()
    scored = run.store.predictions(run.run_id).select("file_name", "line_no", "customer_id", F.lit(None).cast("string").alias("reason"), "probability", "predicted_label")
    rejected = run.store.rejects(run.run_id).select("file_name", "line_no", "reason").join(
        run.store.records(run.run_id).select("file_name", "line_no", "customer_id"), ["file_name", "line_no"]
    )
    return scored.unionByName(rejected, allowMissingColumns=True).select(
        F.substring_index("file_name", "/", 1).cast("bigint").alias("object_id"),
        F.col("line_no").alias("record_no"),
        F.regexp_replace("file_name", "^[^/]*/", "").alias("file_name"),
        "customer_id", "reason", "probability", "predicted_label",
    )
