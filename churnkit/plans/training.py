"""The training job: ingest, prepare, encode, train, gate and publish.

Every stage writes its output under the run folder and the next stage reads
that output back, which cuts lineage (an executor lost late in the job never
forces recomputation from the raw export) and lets a stopped run resume:
a stage whose output is complete is not run again.
"""

from __future__ import annotations

import dataclasses
import hashlib
import logging
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from churnkit.functions.text import clean_strings
from churnkit.operators import evaluate as ev
from churnkit.operators import features as fe
from churnkit.operators import model as mo
from churnkit.operators import prepare as pr
from churnkit.operators import profile as pf
from churnkit.plans.workspace import MODEL_NAME, Workspace
from churnkit.session import files_signature, path_exists
from churnkit.sources import collection as co
from churnkit.sources.csvfiles import read_csv_by_name, write_csv
from churnkit.sources.model_store import ModelStore, list_versions
from churnkit.spec import DEFAULT_SPEC, ChurnSpec

log = logging.getLogger("churnkit")

SCORE_COLUMNS = ("_id", "copy", "customer_id", "churn_label", "probability", "predicted_label")


def prepared_schema(spec: ChurnSpec, features) -> StructType:
    """Schema of prepared rows, typed as the typed training view."""
    fields = [
        StructField(spec.doc_id, StringType()),
        StructField("copy", IntegerType()),
        StructField(spec.key, StringType()),
        StructField("split", StringType()),
        StructField(spec.label, StringType()),
    ]
    for f in features:
        if f in spec.categorical:
            fields.append(StructField(f, StringType()))
        elif f == "tenure_months":
            fields.append(StructField(f, IntegerType()))
        else:
            fields.append(StructField(f, FloatType()))
    return StructType(fields)


class TrainingRun:
    """One training run of the attrition model, identified by ``run_id`` and
    the state of its input.

    ``source`` names where the collection comes from, as arguments of
    ``read_collection`` (``path``, ``fmt``, ``options``); by default the table
    ``subscriber_records`` of the workspace. A source without a path, such as
    a database connector, is read once for each run id.
    """

    def __init__(self, ws: Workspace, run_id: str, spec: ChurnSpec = DEFAULT_SPEC, model_name: str = MODEL_NAME,
                 source: dict | None = None):
        self.ws = ws
        self.spark = ws.spark
        self.run_id = run_id
        self.spec = spec
        self.model_name = model_name
        self.source = source or {"path": ws.table_path("subscriber_records")}
        path = self.source.get("path")
        named = repr(sorted((k, str(v)) for k, v in self.source.items()))
        self.input_id = files_signature(ws.spark, path) if path else hashlib.sha1(named.encode()).hexdigest()[:12]
        self.dir = ws.run_dir(run_id, self.input_id)
        # Names this run's model in the store: a rerun on other input is another model.
        self.model_run = f"{run_id}/{self.input_id}"

    # -- helpers -----------------------------------------------------------
    def _done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.dir}/{name}/_SUCCESS")

    def _path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    @property
    def store(self) -> ModelStore:
        return ModelStore(self.spark, self.ws.store_dir)

    # -- stage 1: raw snapshot -------------------------------------------------
    def snapshot(self) -> DataFrame:
        """Land the collection as a headed CSV snapshot with strings trimmed
        and blanks null, and read it back by name with the declared types."""
        path = self._path("snapshot")
        if not self._done("snapshot"):
            raw = co.read_collection(self.spark, **self.source)
            obs = Observation("snapshot")
            cleaned = clean_strings(raw).observe(obs, F.count(F.lit(1)).alias("rows"))
            write_csv(cleaned, path)
            log.info("snapshot %s: %s rows, %d columns", path, obs.get.get("rows"), len(raw.columns))
        return read_csv_by_name(self.spark, path, co.COLLECTION_SCHEMA)

    # -- stage 2: prepared splits ----------------------------------------------
    def prepared(self) -> DataFrame:
        """Rebalanced, pruned, keyed-split rows typed by name (written as
        headed CSV partitioned by split)."""
        path = self._path("splits")
        spec = self.spec
        if not self._done("splits"):
            # Read and parse the snapshot once for the missing report and the
            # split write; class counts ride along as observed metrics.
            label = F.col(spec.label)
            before = Observation("before")
            used = (spec.doc_id, spec.key, spec.label, *spec.features)
            docs = (
                pf.distinct_for_report(self.snapshot(), used)
                .observe(
                    before,
                    F.count_if(label == spec.positive).alias(spec.positive),
                    F.count_if(label == spec.negative).alias(spec.negative),
                    F.count_if(~label.isin(spec.positive, spec.negative) | label.isNull()).alias("other"),
                )
                .persist()
            )
            after = Observation("after")
            rebalanced = pr.rebalance_keyed(docs, spec).observe(
                after,
                F.count_if(label == spec.positive).alias(spec.positive),
                F.count_if(label == spec.negative).alias(spec.negative),
            )
            pf.missing_report(rebalanced).write.mode("overwrite").parquet(self._path("missing_shares"))
            log.info("class counts before rebalancing: %s; after: %s", before.get, after.get)
            kept = self._kept_from_report()
            cols = co.typed_columns(rebalanced, spec)
            by_name = dict(zip([spec.label] + list(spec.features), cols))
            out = pr.split_keyed(rebalanced, spec).select(
                spec.doc_id, F.col("copy").cast("int"), spec.key, "split",
                by_name[spec.label], *[by_name[f] for f in kept],
            )
            write_csv(out, path, partition_by=["split"])
            docs.unpersist()
        return read_csv_by_name(self.spark, path, prepared_schema(spec, self.kept_features))

    def _kept_from_report(self) -> list:
        """Features whose missing share on the rebalanced rows is within the
        threshold, in feature order. The report has one row per column, so
        the decision is made on the Spark driver."""
        spec = self.spec
        limit = 100.0 * spec.missing_threshold
        report = self.spark.read.parquet(self._path("missing_shares")).collect()
        dropped = set(spec.fixed_drop) | {
            r["column_name"] for r in report if r["missing_percentage"] is not None and r["missing_percentage"] > limit
        }
        return [f for f in spec.features if f not in dropped]

    @cached_property
    def kept_features(self) -> list:
        """Features kept by the prepare stage (all but those over the
        missing threshold), in feature order."""
        if not self._done("splits"):
            self.prepared()
        return self._kept_from_report()

    @property
    def kept_spec(self) -> ChurnSpec:
        kept = set(self.kept_features)
        return dataclasses.replace(
            self.spec,
            categorical=tuple(f for f in self.spec.categorical if f in kept),
            numeric=tuple(f for f in self.spec.numeric if f in kept),
        )

    def complete_rows(self, split: str) -> DataFrame:
        """Prepared rows of one split with no null or NaN model column."""
        spec = self.kept_spec
        rows = self.prepared().where(F.col("split") == split)
        return co.complete_cases(rows, spec.model_columns)

    # -- stage 3: encoding and feature table -----------------------------------
    def encoding(self) -> fe.Encoding:
        path = self._path("encoding")
        spec = self.kept_spec
        if not self._done("encoding_done"):
            rows = self.complete_rows("train").persist()
            enc = fe.fit_encoding(rows, spec)
            enc.model.write().overwrite().save(path)
            mo.remember_model(self.spark, path, enc.model)
            self._mark("encoding_done")
            rows.unpersist()
        return fe.Encoding(mo.load_model(self.spark, path), spec)

    def _mark(self, name: str) -> None:
        self.spark.createDataFrame([(self.run_id,)], "run_id string").coalesce(1).write.mode("overwrite").parquet(
            self._path(name)
        )

    def feature_table(self) -> DataFrame:
        """(_id, copy, label_index, features) of complete training rows, as
        stored in the run's Parquet feature table."""
        path = self._path("features")
        if not self._done("features"):
            enc = self.encoding()
            encoded = fe.encode(enc, self.complete_rows("train"))
            encoded.select("_id", "copy", fe.LABEL_INDEX, fe.features_array().alias(fe.FEATURES)).write.mode(
                "overwrite"
            ).parquet(path)
        return self.spark.read.parquet(path)

    # -- stage 4: model and test scores ----------------------------------------
    def model(self) -> PipelineModel:
        path = self._path("model")
        if not self._done("model_done"):
            table = self.feature_table()
            counts = table.groupBy(fe.LABEL_INDEX).count().collect()
            log.info("training rows by label index: %s", sorted((r[0], r[1]) for r in counts))
            trees = mo.train_trees(table, self.spec)
            full = mo.compose(self.encoding(), trees)
            full.write().overwrite().save(path)
            mo.remember_model(self.spark, path, full)
            self._mark("model_done")
        return mo.load_model(self.spark, path)

    def scorable_test_rows(self, enc: fe.Encoding | None = None) -> DataFrame:
        """Complete test rows whose categories the encoding knows."""
        return fe.scorable(enc or self.encoding(), self.complete_rows("test"), finite=False)

    def test_scores(self) -> DataFrame:
        """Complete, scorable test rows with the probability of churn."""
        path = self._path("test_scores")
        if not self._done("test_scores"):
            scored = mo.score(self.model(), self.scorable_test_rows(), ["_id", "copy", "customer_id", self.spec.label], self.spec)
            scored.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- stage 5: gate ---------------------------------------------------------
    def gate(self) -> DataFrame:
        """Score challenger and champion on the same complete test rows by
        weighted recall (accuracy) and decide on promotion. The decision is
        stored with the run and appended to the evaluation report; the gate
        counts as done only after both. The run's own model, if it has been
        published, is never its champion."""
        path = self._path("gate")
        spec = self.spec
        if not self._done("gate_done"):
            store = self.store
            champ = store.latest(self.model_name, other_than_run=self.model_run)
            challenger = self.model()
            rows = self.scorable_test_rows()
            if champ is not None:
                champion = store.load(champ[1])
                rows = fe.scorable(mo.encoding_of(champion, spec), rows, finite=False)
            rows = rows.persist()
            keep = ["_id", "copy", spec.label]
            scored = mo.score(challenger, rows, keep, spec).withColumn("model", F.lit("challenger"))
            if champ is not None:
                scored = scored.unionByName(mo.score(champion, rows, keep, spec).withColumn("model", F.lit("champion")))
            right = (F.col("predicted_label") == F.col(spec.label)).cast("double")
            scores = scored.agg(
                F.count_if(F.col("model") == "challenger").cast("bigint").alias("test_rows"),
                F.avg(F.when(F.col("model") == "challenger", right)).alias("challenger_score"),
                F.avg(F.when(F.col("model") == "champion", right)).alias("champion_score"),
            )
            result = ev.promotion_gate(scores, spec.min_gain).select(
                "test_rows", "challenger_score", "champion_score", "gain", "accepted"
            )
            result.coalesce(1).write.mode("overwrite").parquet(path)
            rows.unpersist()
            report = self.spark.read.parquet(path).select(
                F.lit(self.run_id).alias("run_id"), "*", F.current_timestamp().alias("evaluated_at")
            )
            append_evaluation_report(report, self.ws.path("evaluation_report"))
            self._mark("gate_done")
        return self.spark.read.parquet(path)

    # -- stage 6: publish ------------------------------------------------------
    def publish(self) -> DataFrame:
        """Publish the model if the gate accepts it; returns its version row,
        or no row if it was rejected."""
        if not self.gate().first()["accepted"]:
            return self.spark.createDataFrame([], "model_name string, version bigint, object_key string")
        listing = self.ws.table_path("model_objects")
        known = list_versions(self.spark.read.parquet(listing)) if path_exists(self.spark, listing) else None
        return self.store.publish(self.model(), self.model_name, self.model_run, known)

    def train_and_promote(self) -> DataFrame:
        """Run every stage in order and publish the model when accepted."""
        self.snapshot()
        self.prepared()
        train_rows = self.feature_table().count()
        gate = self.gate().first()
        published = self.publish().first()
        version = published["version"] if published else None
        return self.spark.createDataFrame(
            [(self.run_id, train_rows, gate["test_rows"], gate["challenger_score"], gate["champion_score"],
              bool(gate["accepted"]), version)],
            "run_id string, train_rows bigint, test_rows bigint, challenger_score double, "
            "champion_score double, accepted boolean, version bigint",
        )


def append_evaluation_report(rows: DataFrame, path: str) -> None:
    """Write rows into the report partitioned by run id: a rerun replaces its
    own partition, other runs' rows are never touched."""
    rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
