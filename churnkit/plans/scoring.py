"""Batch scoring of the inbox with the newest model.

A scoring run validates the listed objects (the file manifest), parses the
records of valid objects, routes records the model cannot take to a rejects
table with a reason, scores the rest and stores predictions. The prediction
store is append-only, one folder per (run id, attempt); the input ledger is
the commit log: an attempt's predictions for a file become visible only once
the ledger records that file for that attempt. A run that stops part way
leaves invisible rows behind, and the next run scores those files again
from their start.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnkit.operators import features as fe
from churnkit.operators import model as mo
from churnkit.operators.merge import latest_table
from churnkit.plans.modeling import champion_version
from churnkit.plans.preparation import main_run
from churnkit.plans.workspace import Workspace
from churnkit.session import broadcast_if_small, files_signature, path_exists
from churnkit.sources import inbox
from churnkit.spec import DEFAULT_SPEC, ChurnSpec

log = logging.getLogger("churnkit")

PREDICTION_COLUMNS = ("file_name", "line_no", "customer_id", "probability", "predicted_label")
PREDICTION_SCHEMA = (
    "file_name string, line_no bigint, customer_id string, probability double, predicted_label string, "
    "run_id string, attempt string"
)
REJECT_SCHEMA = "file_name string, line_no bigint, reason string, feature string, run_id string, attempt string"
LEDGER_SCHEMA = "file_name string, landed_at timestamp, status string, run_id string, attempt string, recorded_at timestamp"


class ScoringStore:
    """Prediction store, rejects, manifests and input ledger of a workspace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.predictions_path = f"{self.root}/predictions"
        self.ledger_path = f"{self.root}/input_ledger"
        self.rejects_path = f"{self.root}/rejects"
        self.records_path = f"{self.root}/records"
        self.manifest_path = f"{self.root}/manifests"
        self.failed_path = f"{self.root}/failed_inputs"

    def ledger(self) -> DataFrame:
        if path_exists(self.spark, f"{self.ledger_path}/_SUCCESS"):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def current_ledger(self) -> DataFrame:
        """The latest ledger entry of every recorded object."""
        led = self.ledger()
        best = led.groupBy("file_name").agg(
            F.max_by(F.struct(*[c for c in led.columns if c != "file_name"]), F.struct("recorded_at", "attempt")).alias("e")
        )
        return best.select("file_name", "e.*")

    def record(self, entries: DataFrame) -> None:
        """Append ledger entries (file_name, landed_at, status, run_id, attempt)."""
        entries.select(
            "file_name", "landed_at", "status", "run_id", "attempt", F.current_timestamp().alias("recorded_at")
        ).write.mode("append").parquet(self.ledger_path)

    def write_predictions(self, scored: DataFrame, run_id: str, attempt: str) -> None:
        (
            scored.select(*PREDICTION_COLUMNS)
            .withColumn("run_id", F.lit(run_id))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "attempt")
            .parquet(self.predictions_path)
        )

    def write_table(self, df: DataFrame, path: str, run_id: str, attempt: str) -> None:
        (
            df.withColumn("run_id", F.lit(run_id))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "attempt")
            .parquet(path)
        )

    def read_attempts(self, path: str, schema) -> DataFrame:
        """A table partitioned by run id and attempt, read with its schema so
        that partition values stay text."""
        return self.spark.read.schema(schema).parquet(path)

    def visible(self, path: str, schema, run_id: str | None = None) -> DataFrame:
        """Rows of a per-attempt table whose file the ledger commits to that
        attempt."""
        if not path_exists(self.spark, path):
            return None
        rows = self.read_attempts(path, schema)
        committed = self.current_ledger().select("file_name", "run_id", "attempt")
        if run_id is not None:
            rows = rows.where(F.col("run_id") == run_id)
            committed = committed.where(F.col("run_id") == run_id)
        # One ledger row per object: broadcast it when the count allows, so a
        # file holding a large share of all rows is not sent to one task.
        committed = broadcast_if_small(committed, self.ledger().count())
        return rows.join(committed, ["file_name", "run_id", "attempt"], "left_semi")

    def predictions(self, run_id: str | None = None) -> DataFrame:
        out = self.visible(self.predictions_path, PREDICTION_SCHEMA, run_id)
        if out is None:
            return self.spark.createDataFrame([], PREDICTION_SCHEMA)
        return out

    def records(self, run_id: str | None = None) -> DataFrame:
        """Typed records of the committed files, scored or not."""
        schema = _per_attempt(self.spark.read.parquet(self.records_path).drop("run_id", "attempt").schema)
        return self.visible(self.records_path, schema, run_id).drop("reason", "feature")

    def rejects(self, run_id: str | None = None) -> DataFrame:
        out = self.visible(self.rejects_path, REJECT_SCHEMA, run_id)
        if out is None:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return out


def _per_attempt(schema: StructType) -> StructType:
    """The schema of a table that is partitioned by run id and attempt."""
    return StructType([*schema.fields, StructField("run_id", StringType()), StructField("attempt", StringType())])


def pending_inputs(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed objects the ledger has not recorded: status 'score' when valid,
    else 'failed'."""
    todo = manifest.join(ledger.select("file_name"), "file_name", "left_anti")
    return todo.select(
        "file_name", "landed_at", F.when(F.col("valid"), F.lit("score")).otherwise(F.lit("failed")).alias("status"),
        *[c for c in manifest.columns if c not in ("file_name", "landed_at")],
    )


class BatchScoring:
    """One scoring run over the inbox of a workspace."""

    def __init__(self, ws: Workspace, run_id: str, model: PipelineModel, spec: ChurnSpec = DEFAULT_SPEC,
                 store_root: str | None = None):
        self.ws = ws
        self.spark = ws.spark
        self.run_id = run_id
        self.model = model
        self.spec = spec
        self.store = ScoringStore(ws.spark, store_root or ws.path("scoring"))
        self.encoding = mo.encoding_of(model, spec)

    def files(self) -> DataFrame:
        return self.ws.table("inbox_files")

    def lines(self) -> DataFrame:
        return self.ws.table("inbox_lines")

    def manifest(self, files: DataFrame | None = None) -> DataFrame:
        """Manifest of all listed objects, or of ``files`` only (their lines
        are selected with a semi-join before the header aggregate)."""
        listed = self.files() if files is None else files
        count = listed.count()
        lines = self.lines()
        if files is not None:
            lines = lines.join(broadcast_if_small(files.select("file_name"), count), "file_name", "left_semi")
        return inbox.input_manifest(listed, lines, self.spec, count)

    def records(self, manifest: DataFrame, valid_files: int | None = None) -> DataFrame:
        return inbox.typed_scoring_rows(manifest, self.lines(), self.spec, valid_files)

    def split_records(self, tagged: DataFrame):
        """(rejects, scorable) of typed records that ``mark_rejected`` has marked."""
        rejects = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "feature")
        scorable = tagged.where(F.col("reason").isNull()).drop("reason", "feature")
        return rejects, scorable

    def score(self, scorable: DataFrame) -> DataFrame:
        return mo.score(self.model, scorable, ["file_name", "line_no", "customer_id"], self.spec)

    def run(self, attempt: str | None = None, files: DataFrame | None = None) -> str:
        """Score every listed object the ledger has not recorded and commit it.

        Steps: write the manifest of pending objects, list invalid ones as
        failed, write rejects and predictions, then record all pending
        objects in the ledger (the commit).
        """
        attempt = attempt or uuid.uuid4().hex[:12]
        pending = self.score_pending(attempt, files)
        self.commit(pending, attempt)
        return attempt

    def commit(self, pending: DataFrame, attempt: str) -> None:
        """Record the attempt's objects in the ledger, which makes its
        predictions and rejects visible."""
        self.store.record(
            pending.select("file_name", "landed_at", "status", F.lit(self.run_id).alias("run_id"),
                           F.lit(attempt).alias("attempt"))
        )

    def score_pending(self, attempt: str, files: DataFrame | None = None) -> DataFrame:
        """Write manifest, failed list, rejects and predictions of the objects
        the ledger has not recorded; returns the pending manifest rows."""
        st = self.store
        ledger = st.current_ledger()
        listed = self.files() if files is None else files
        # Only objects the ledger lacks are read: their lines are picked with
        # a semi-join before the header aggregate and the parse.
        todo = listed.join(broadcast_if_small(ledger.select("file_name"), st.ledger().count()), "file_name", "left_anti")
        if todo.isEmpty():
            log.info("scoring run %s: no pending objects", self.run_id)
            return pending_inputs(self.manifest(todo), ledger).limit(0)
        pending = pending_inputs(self.manifest(todo), ledger)
        st.write_table(pending, st.manifest_path, self.run_id, attempt)
        pending = st.read_attempts(st.manifest_path, _per_attempt(pending.schema)).where(
            (F.col("run_id") == self.run_id) & (F.col("attempt") == attempt)
        )
        failed = pending.where(F.col("status") == "failed").select("file_name", "landed_at", "missing_columns")
        st.write_table(failed, st.failed_path, self.run_id, attempt)
        valid = pending.where(F.col("status") == "score")
        n_valid = valid.count()
        # Parse and check once, and store the typed records with the reason
        # against each: rejects and predictions both read them, and filters on
        # parsed fields never re-run the CSV split or the check.
        records = fe.mark_rejected(self.encoding, self.records(valid, n_valid))
        st.write_table(records, st.records_path, self.run_id, attempt)
        records = st.read_attempts(st.records_path, _per_attempt(records.schema)).where(
            (F.col("run_id") == self.run_id) & (F.col("attempt") == attempt)
        ).drop("run_id", "attempt")
        rejects, scorable = self.split_records(records)
        st.write_table(rejects, st.rejects_path, self.run_id, attempt)
        st.write_predictions(self.score(scorable), self.run_id, attempt)
        log.info("scoring run %s attempt %s: %d valid objects", self.run_id, attempt, n_valid)
        return pending


# -- jobs over a folder of input tables ------------------------------------------

MAIN_SCORING_RUN = "main"


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace(spark, data_dir)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    files = ws.table("inbox_files")
    return inbox.input_manifest(files, ws.table("inbox_lines"), DEFAULT_SPEC, files.count())


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed inbox object with its header check and routing; the
    manifest is stored for the run and its invalid objects are listed as
    failed."""
    ws = _ws(spark, data_dir)
    path = ws.path("inbox", "manifest")
    _manifest(spark, data_dir).write.mode("overwrite").parquet(path)
    manifest = spark.read.parquet(path)
    failed = manifest.where(~F.col("valid")).select("file_name", "landed_at", "missing_columns")
    store = ScoringStore(spark, ws.path("inbox"))
    store.write_table(failed, store.failed_path, MAIN_SCORING_RUN, "manifest")
    return manifest.select("file_name", "is_csv", "header_fields", "missing_columns", "valid")


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid objects grouped by header layout."""
    return inbox.header_layouts(_manifest(spark, data_dir))


def typed_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the valid inbox objects, bound by header name.

    The parsed records are stored once in the workspace and read back, so
    reports that filter on parsed fields scan columns instead of splitting
    every line again.
    """
    ws = _ws(spark, data_dir)
    path = ws.path("inbox", "records", ws.signature("inbox_files", "inbox_lines"))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        manifest = _manifest(spark, data_dir)
        files = ws.table("inbox_files").count()
        recs = inbox.typed_scoring_rows(manifest, ws.table("inbox_lines"), DEFAULT_SPEC, files)
        recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and approximate distinct customers per object and overall
    (HyperLogLog++ sketches merged across executors)."""
    recs = typed_scoring_rows(spark, data_dir)
    return recs.rollup("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("customer_id", 0.01).alias("customers"),
    )


def inbox_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unusable values per valid object and feature."""
    recs = typed_scoring_rows(spark, data_dir)
    feats = list(DEFAULT_SPEC.features)
    per = recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f).isNull()).cast("bigint").alias(f) for f in feats],
    )
    stacked = per.select(
        "file_name", "records",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("missing")) for f in feats])),
    )
    return stacked.withColumn("missing_percentage", F.col("missing") * 100.0 / F.col("records"))


def _main_encoding(spark: SparkSession, data_dir: str) -> fe.Encoding:
    return main_run(spark, data_dir).encoding()


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox records the model cannot score, with the first reason and
    feature, written to the rejects table under the run id and read back."""
    recs = typed_scoring_rows(spark, data_dir)
    marked = fe.mark_rejected(_main_encoding(spark, data_dir), recs)
    rejects = marked.select("file_name", "line_no", "reason", "feature").where("reason is not null")
    store = ScoringStore(spark, _ws(spark, data_dir).path("inbox"))
    store.write_table(rejects, store.rejects_path, MAIN_SCORING_RUN, "rejects")
    written = store.read_attempts(store.rejects_path, REJECT_SCHEMA)
    return written.where((F.col("run_id") == MAIN_SCORING_RUN) & (F.col("attempt") == "rejects")).drop("run_id", "attempt")


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of inbox records that training never saw."""
    ws = _ws(spark, data_dir)
    enc = _main_encoding(spark, data_dir)
    recs = fe.mark_unseen(enc, typed_scoring_rows(spark, data_dir))
    spec = DEFAULT_SPEC
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), fe.is_unseen(enc, c).alias("unseen"))
            for c in spec.categorical
        ]
    )
    unseen = recs.select("file_name", F.inline(pairs)).where(F.col("value").isNotNull() & F.col("unseen"))
    landed = ws.table("inbox_files").select("file_name", "landed_at")
    per_file = unseen.groupBy("feature", "value", "file_name").agg(F.count(F.lit(1)).alias("records"))
    per_file = per_file.join(landed, "file_name", "left")
    return per_file.groupBy("feature", "value").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.min("landed_at").alias("first_landed"),
    )


def encode_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vectors of the scorable inbox records, with the fitted
    encoding of the training run."""
    enc = _main_encoding(spark, data_dir)
    recs = typed_scoring_rows(spark, data_dir)
    scorable = fe.scorable(enc, recs).drop(DEFAULT_SPEC.label)
    return fe.encode(enc, scorable).select("file_name", "line_no", fe.features_array().alias("features"))


def scoring_run(spark: SparkSession, data_dir: str, run_id: str = MAIN_SCORING_RUN, pinned: int | None = None) -> BatchScoring:
    """A scoring run with the newest model or version ``pinned``.

    Each version has its own ledger and predictions: once a new model is
    published, all objects are scored again, and no run mixes two models.
    """
    ws = _ws(spark, data_dir)
    version, model = champion_version(spark, data_dir, pinned)
    return BatchScoring(ws, run_id, model, DEFAULT_SPEC, store_root=ws.path("scoring", f"version-{version}"))


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring entry point: score every pending inbox object with the
    newest model and return the run's stored predictions."""
    bs = scoring_run(spark, data_dir)
    bs.run()
    return bs.store.predictions(bs.run_id).select(*PREDICTION_COLUMNS)


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions stored for the main scoring run, read back alone."""
    bs = scoring_run(spark, data_dir)
    bs.run()
    return bs.store.predictions(MAIN_SCORING_RUN).select("run_id", *PREDICTION_COLUMNS)


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n scored records by file and line (the console preview)."""
    return batch_score(spark, data_dir).orderBy("file_name", "line_no").limit(n)


def batch_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid object: scored and rejected records, predicted churners,
    their share and the mean probability."""
    bs = scoring_run(spark, data_dir)
    bs.run()
    scored = bs.store.predictions(bs.run_id).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("predicted_label") == DEFAULT_SPEC.positive).cast("bigint").alias("predicted_churners"),
        F.avg("probability").alias("mean_probability"),
    )
    rej = bs.store.rejects(bs.run_id).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    valid = _manifest(spark, data_dir).where("valid").select("file_name")
    out = valid.join(scored, "file_name", "left").join(rej, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("predicted_churners", F.lit(0)).cast("bigint").alias("predicted_churners"),
        F.try_divide(F.col("predicted_churners").cast("double"), F.col("scored")).alias("churn_share"),
        "mean_probability",
    )


def merge_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current prediction per customer, the latest-landed file winning."""
    ws = _ws(spark, data_dir)
    listing = ws.table("inbox_files").select("file_name", "landed_at")
    bs = scoring_run(spark, data_dir)
    bs.run()
    scored = bs.store.predictions(bs.run_id).join(broadcast_if_small(listing, listing.count()), "file_name")
    scored = scored.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "file_name", "line_no", "landed_at", "probability", "predicted_label"
    )
    table = latest_table(spark, f"{bs.store.root}/current", "customer_id", ["landed_at", "file_name", "line_no"])
    return table.merge(scored, files_signature(spark, bs.store.ledger_path))


# Probabilities at which the scoring report cuts the scored records.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of the churn probability of the main scoring run's records
    (approximate, relative rank error 1e-4), with the number of records and
    the share predicted to leave, to watch for shifts in model or input."""
    scored = batch_score(spark, data_dir)
    wide = scored.agg(
        F.percentile_approx("probability", list(DECILES), 10000).alias("q"),
        F.count(F.lit(1)).alias("records"),
        F.avg((F.col("predicted_label") == DEFAULT_SPEC.positive).cast("double")).alias("churn_share"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in DECILES]).alias("p"), F.col("q").alias("probability"))
    return wide.select(F.inline(pairs), "records", "churn_share")
