"""The model store: version listing, choice of the scoring version and
publication of new versions.

A version is an integer (Unix seconds at training time) under
``models/<name>/<version>/model.zip``. Listings of object keys are parsed
with one regular expression; anything else under the store (folder markers,
partial uploads, backups, other spellings) is ignored. Our own store saves
the Spark ML model folder under that key and appends a row to a Parquet
version table only after the save succeeded, so no version row ever points
at missing files (one writer per model name is assumed).
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators.model import load_model
from churnkit.session import path_exists

VERSION_KEY_PATTERN = r"^models/([^/]+)/([0-9]+)/model\.zip$"
REGISTRY_SCHEMA = "model_name string, version bigint, object_key string, modified_at timestamp, run_id string"


def list_versions(listing: DataFrame) -> DataFrame:
    """One row per version object of a listing (object_key, modified_at):
    model_name, version (leading zeros ignored), object_key, modified_at and
    rank (1 + number of distinct greater versions of the same model)."""
    key = F.col("object_key")
    parsed = listing.where(key.rlike(VERSION_KEY_PATTERN)).select(
        F.regexp_extract(key, VERSION_KEY_PATTERN, 1).alias("model_name"),
        F.regexp_extract(key, VERSION_KEY_PATTERN, 2).try_cast("bigint").alias("version"),
        key,
        F.col("modified_at"),
    ).where(F.col("version").isNotNull())
    w = Window.partitionBy("model_name").orderBy(F.col("version").desc())
    return parsed.withColumn("rank", F.dense_rank().over(w).cast("int"))


def choose_version(versions: DataFrame, model_name: str, pinned: int | None = None) -> DataFrame:
    """The version to score with: the pinned one when given, else the
    greatest; among equal versions the smallest object key. No row when the
    model has no such version. ``versions`` counts the model's versions."""
    mine = versions.where(F.col("model_name") == model_name)
    chosen = mine if pinned is None else mine.where(F.col("version") == F.lit(pinned))
    best = chosen.groupBy("model_name").agg(F.min(F.struct((-F.col("version")).alias("nv"), F.col("object_key"))).alias("b"))
    counts = mine.groupBy("model_name").agg(F.count(F.lit(1)).alias("versions"))
    return best.join(counts, "model_name").select(
        "model_name", (-F.col("b.nv")).alias("version"), F.col("b.object_key").alias("object_key"), "versions"
    )


class ModelStore:
    """A folder of saved models plus a Parquet table of their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry_path = f"{self.root}/_versions"

    def registry(self) -> DataFrame:
        if path_exists(self.spark, self.registry_path):
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)
        return self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def versions(self) -> DataFrame:
        return list_versions(self.registry())

    def latest(self, model_name: str, pinned: int | None = None, other_than_run: str | None = None):
        """(version, object_key) of the chosen version, or None. Versions that
        ``other_than_run`` has published do not count."""
        known = self.registry()
        if other_than_run is not None:
            known = known.where(F.col("run_id") != other_than_run)
        row = choose_version(list_versions(known), model_name, pinned).first()
        return None if row is None else (row["version"], row["object_key"])

    def load(self, object_key: str) -> PipelineModel:
        return load_model(self.spark, f"{self.root}/{object_key}")

    def published_by(self, model_name: str, run_id: str):
        row = (
            self.registry()
            .where((F.col("model_name") == model_name) & (F.col("run_id") == run_id))
            .orderBy("version")
            .first()
        )
        return None if row is None else row["version"]

    def publish(self, model: PipelineModel, model_name: str, run_id: str, known_versions: DataFrame | None = None,
                version: int | None = None) -> DataFrame:
        """Save ``model`` as a new version and record it; returns the version
        row (model_name, version, object_key).

        The version is ``version`` or the current Unix second, raised above every version of
        the model already known (this store and ``known_versions``). A run id
        that already published returns its version without a second one.
        """
        done = self.published_by(model_name, run_id)
        if done is None:
            known = self.versions()
            if known_versions is not None:
                known = known.unionByName(known_versions.select(known.columns))
            top = known.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
            version = int(time.time()) if version is None else version
            if top is not None and version <= top:
                version = int(top) + 1
            key = f"models/{model_name}/{version}/model.zip"
            model.write().overwrite().save(f"{self.root}/{key}")
            row = self.spark.createDataFrame(
                [(model_name, version, key, run_id)], "model_name string, version bigint, object_key string, run_id string"
            ).select("model_name", "version", "object_key", F.current_timestamp().alias("modified_at"), "run_id")
            row.coalesce(1).write.mode("append").parquet(self.registry_path)
            done = version
        return self.spark.createDataFrame(
            [(model_name, int(done), f"models/{model_name}/{int(done)}/model.zip")],
            "model_name string, version bigint, object_key string",
        )
