"""Keyed tables that batches are merged into, without a table format.

A table is cut into buckets by key. A merge rewrites the buckets that the batch
touches, reduced together with it, into a new folder, and then writes a new list
of where each bucket's current rows lie. Readers follow the newest list: they
see a merge whole or not at all, and read no older batch. Folders that no list
names any more can be deleted at any time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.session import path_exists

BUCKETS = 16
LIST_SCHEMA = "bucket int, folder string, batch string, version int"


def latest_per_key(df: DataFrame, key: str, order_cols) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order_cols``
    (compared in order)."""
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank = F.struct(*[F.col(f"`{c}`") for c in order_cols])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(row, rank).alias("__r"))
    return best.select(*[F.col(f"__r.`{c}`").alias(c) for c in cols])


class KeyedTable:
    """A persistent table keyed by ``key``.

    ``combine`` reduces the rows of some keys, old and new, to those that the
    table keeps. Its result must not depend on how the rows came in batches, nor
    on repeats. Rows without a key are left out. The number of ``buckets`` is
    fixed with the first merge; a bucket is written by many tasks if it is large.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.combine, self.buckets = spark, path.rstrip("/"), key, combine, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _lists(self) -> DataFrame:
        """All lists ever written, one small file each."""
        if path_exists(self.spark, f"{self.path}/lists"):
            return self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists")
        return self.spark.createDataFrame([], LIST_SCHEMA)

    def _newest(self) -> tuple[int, dict[int, str]]:
        lists = self._lists()
        version = lists.agg(F.max("version")).first()[0] or 0
        return version, {r["bucket"]: r["folder"] for r in lists.where(F.col("version") == version).collect()}

    def _read(self, places: dict[int, str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{folder}/bucket={bucket}" for bucket, folder in sorted(places.items())])

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Merge ``batch`` and return the table. Merging it again changes
        nothing; under the same ``batch_id`` it is not even read again. Two
        merges at once cannot both succeed: the later one fails and leaves the
        table as it is."""
        rows = batch.where(F.col(self.key).isNotNull())
        version, places = self._newest()
        if not self._lists().where(F.col("batch") == batch_id).isEmpty():
            return self.current()
        touched = [r[0] for r in rows.select(self._bucket().alias("bucket")).distinct().collect()]
        if not touched:
            return self._read(places) if places else self.combine(rows)
        old = {b: places[b] for b in touched if b in places}
        merged = self.combine(self._read(old).unionByName(rows, allowMissingColumns=True) if old else rows)
        folder = f"rows-{uuid.uuid4().hex}"
        # The merged rows lie spread by key; to sort them by bucket first would compute them twice.
        merged.withColumn("bucket", self._bucket()).write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        places |= {b: folder for b in touched}
        named = self.spark.createDataFrame([(b, f, batch_id) for b, f in places.items()], "bucket int, folder string, batch string")
        named.coalesce(1).write.parquet(f"{self.path}/lists/version={version + 1}")
        return self._read(places)

    def current(self) -> DataFrame:
        """The merged rows. The table must have some."""
        return self._read(self._newest()[1])


def latest_table(spark: SparkSession, path: str, key: str, order_cols) -> KeyedTable:
    """A table that keeps the row with the greatest ``order_cols`` of each key."""
    return KeyedTable(spark, path, key, lambda rows: latest_per_key(rows, key, order_cols))


def history_table(spark: SparkSession, path: str, key: str, order_cols: tuple[str, str], tracked: list[str]) -> KeyedTable:
    """A table of the periods in which none of the ``tracked`` columns changed.

    Batches hold records with ``key``, the two ``order_cols`` (a time and the
    record's id) and the tracked columns. Every period remembers its records, so
    that a late one can split the period it falls in, or join two.
    """
    moment, name = order_cols
    state = F.struct(*tracked)

    def combine(rows: DataFrame) -> DataFrame:
        mark = F.array(F.struct(F.col(moment).alias("at"), F.col(name).alias("id")))
        marks = F.coalesce("records", mark) if "records" in rows.columns else mark
        single = rows.select(key, *tracked, F.explode(marks).alias("record")).dropDuplicates([key, "record"])
        order = Window.partitionBy(key).orderBy("record.at", "record.id")
        previous = F.lag(F.struct(state.alias("state"))).over(order)
        new = previous.isNull() | ~previous["state"].eqNullSafe(state)
        numbered = single.withColumn("new", new.cast("int")).withColumn("period", F.sum("new").over(order).cast("int"))
        periods = numbered.groupBy(key, "period").agg(F.array_sort(F.collect_list("record")).alias("records"), *[F.first(c).alias(c) for c in tracked])
        begins = periods.withColumn("valid_from", F.col("records")[0]["at"])
        following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("period"))
        return begins.withColumn("valid_to", following)

    return KeyedTable(spark, path, key, combine)
