"""Shards of nearly equal size that keep groups of documents together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import stored

PROBES = 48


def running_totals(rows: DataFrame, order: list[str], size: str) -> DataFrame:
    """Add ``bytes_to`` and ``rows_to``, the running sum of ``size`` and the
    running row number over all rows in ``order``, each row included.

    Rows are dealt out in ranges of ``order``; sums run within ranges and
    start from the totals of the ranges before. No task sees more than its
    range. Rows equal in ``order`` are numbered in either order.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
        .select("range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])
    )
    within = Window.partitionBy("range").orderBy(*order, size).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("bytes_in", F.sum(size).over(within)).withColumn("rows_in", F.row_number().over(Window.partitionBy("range").orderBy(*order, size)))
        .join(F.broadcast(starts), "range")  # one row for each partition
        .withColumn("bytes_to", F.col("bytes_in") + F.col("bytes_before"))
        .withColumn("rows_to", F.col("rows_in") + F.col("rows_before"))
        .drop("range", "bytes_in", "rows_in", "bytes_before", "rows_before")
    )


def _reach(ends: DataFrame, targets: list[int], largest: int) -> list[int]:
    """For each target the last group end that is not above it, 0 if none.
    Group ends are at most ``largest`` apart, so only those near a target are
    looked at."""
    ordered = sorted(set(targets))
    next_target = F.size(F.filter(F.lit(ordered), lambda t: t < F.col("end")))
    near = ends.where(F.col("end").between(ordered[0] - largest, ordered[-1]))
    found = near.groupBy(next_target.alias("probe")).agg(F.max("end").alias("end")).collect()
    by_probe = {r["probe"]: r["end"] for r in found}
    reached, last = {}, 0
    for probe, target in enumerate(ordered):
        reached[target] = last = max(last, by_probe.get(probe, 0))
    return [reached[t] for t in targets]


def smallest_capacity(ends: DataFrame, shards: int) -> list[int]:
    """Where to cut ordered groups into ``shards`` runs whose largest is as
    small as can be.

    ``ends`` has one row for each group: ``end``, the running size up to and
    with it, and ``size``. A capacity is feasible if filling every shard as
    far as it goes uses up the groups. The smallest one lies between the
    larger of an even share and the largest group, and the sum of the two; the
    search narrows this interval by checking evenly spaced capacities, all of
    a round in the same queries. Returns the last ``end`` of each shard but
    the last.
    """
    total, largest = (int(v or 0) for v in ends.agg(F.max("end"), F.max("size")).first())
    low = max(-(-total // shards), largest)  # smallest that may be feasible
    high = low + largest  # always feasible
    cuts: list[int] = []
    while True:
        step = max(1, -(-(high - low + 1) // PROBES))
        tried = [*range(low, high, step), high]
        reached = [[] for _ in tried]
        at = [0] * len(tried)
        for _ in range(shards - 1):
            at = _reach(ends, [a + c for a, c in zip(at, tried)], largest)
            for cut, a in zip(reached, at):
                cut.append(a)
        best = next(i for i, (a, c) in enumerate(zip(at, tried)) if total - a <= c)
        cuts, high = reached[best], tried[best]
        if best == 0 or tried[best] - tried[best - 1] == 1:
            return cuts
        low = tried[best - 1] + 1


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put all documents into ``shards`` shards of nearly equal bytes, equal
    texts into the same one.

    A document's ``size`` is the UTF-8 length of its text plus 1 (null: 1).
    Groups of equal texts are ordered by a hash and cut by
    :func:`smallest_capacity`. Returns for each row of ``docs`` ``doc_id``,
    ``size``, ``text_crc32`` (null text: that of an empty one), ``shard`` from
    0 and ``slot``, its place in the shard from 0 without gaps. An empty table
    gives an empty result; with fewer groups than shards, some stay empty.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    group = ["text_hash", "text_crc32"]
    placed = stored(running_totals(marked, [*group, "doc_id"], "size"))
    ends = stored(
        placed.groupBy(*group).agg(F.max("bytes_to").alias("end"), F.sum("size").alias("size"), F.max("rows_to").alias("rows"))
        .select("end", "size", "rows").repartitionByRange("end").sortWithinPartitions("end")
    )
    cuts = smallest_capacity(ends, shards)
    rows_at = {r["end"]: r["rows"] for r in ends.where(F.col("end").isin(cuts)).collect()} if any(cuts) else {}
    shard = sum(((F.col("bytes_to") > c).cast("int") for c in cuts), F.lit(0))
    start = F.element_at(F.array(F.lit(0), *[F.lit(rows_at.get(c, 0)) for c in cuts]).cast("array<long>"), F.col("shard") + 1)
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_to") - 1 - start).alias("slot")
    )
