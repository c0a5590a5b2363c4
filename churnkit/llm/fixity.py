"""Merkle trees over WARC archives, and an audit that compares replicas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.sharding import running_totals
from churnkit.llm.shared import stored


@dataclass(frozen=True)
class Tree:
    """The lowest nodes cover ``leaf_bytes`` of an archive file each, and every
    node above covers ``fanout`` of those below. ``file_bytes`` is how much of
    the record stream one file takes."""

    leaf_bytes: int = 1 << 20
    fanout: int = 16
    file_bytes: int = 1 << 30

    @property
    def levels(self) -> int:
        """Levels up to a single node for each file."""
        level, covered = 0, self.leaf_bytes
        while covered < self.file_bytes:
            level, covered = level + 1, covered * self.fanout
        return level + 1


def warc_record(url: Column, content: Column) -> Column:
    """A WARC resource record: header, content and end. Nulls are empty."""
    content = F.coalesce(content, F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"),
    )


def _measured(pages: DataFrame) -> DataFrame:
    record = warc_record(F.col("url"), F.col("html"))
    return pages.select("page_id", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("record_sha256"))


def _placed(measured: DataFrame, tree: Tree) -> DataFrame:
    at = F.col("bytes_to") - F.col("length")
    return running_totals(measured, ["page_id", "record_sha256"], "length").select(
        F.floor(at / tree.file_bytes).cast("long").alias("file"),
        (at % tree.file_bytes).alias("offset"), "length", "page_id", "record_sha256",
    )


def archive_index(pages: DataFrame, tree: Tree = Tree()) -> DataFrame:
    """Where each page's WARC record lies, with its hash.

    Records of ``pages`` (``page_id, url, html``) follow each other in order
    of ``page_id`` and are cut into files by ``tree.file_bytes``; a record
    belongs to the file in which it starts. Returns ``file``, ``offset`` in
    it, ``length``, ``page_id`` and ``record_sha256`` for every row. Rows that
    repeat a ``page_id`` are records of their own.
    """
    return _placed(_measured(pages), tree)


def replica_index(pages: DataFrame, original: DataFrame, tree: Tree = Tree()) -> DataFrame:
    """Index of a second copy of the pages, by the places of the original.

    ``original`` is the :func:`archive_index` of the first copy. A record
    stands where the original has its ``page_id``, whatever its length, so a
    missing or resized record moves no other. Of rows that repeat a
    ``page_id``, equal records are matched first and the others in order of
    their hashes. Records that the original lacks follow in files of their own.
    """

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("record_sha256")))

    def matched(places: DataFrame, records: DataFrame, *keys: str) -> DataFrame:
        """All places and records, side by side where ``keys`` are equal."""
        places = numbered(places, *keys).select(
            "file", "offset", *[F.col(c).alias(f"place_{c}") for c in ("page_id", "record_sha256", "nth")]
        )
        same = [F.col(c).eqNullSafe(F.col(f"place_{c}")) for c in (*keys, "nth")]
        return stored(places.join(numbered(records, *keys), same, "full"))

    columns = ["file", "offset", "length", "page_id", "record_sha256"]
    equal = matched(original, _measured(pages), "page_id", "record_sha256")
    places = equal.where("nth is null").select("file", "offset", F.col("place_page_id").alias("page_id"), F.col("place_record_sha256").alias("record_sha256"))
    records = equal.where("place_nth is null").select("length", "page_id", "record_sha256")
    changed = matched(places, records, "page_id")
    both = "nth is not null and place_nth is not null"
    files = original.agg(F.coalesce(F.max("file") + 1, F.lit(0))).first()[0]
    added = _placed(changed.where("place_nth is null").select("length", "page_id", "record_sha256"), tree)
    return (
        equal.where(both).select(*columns).unionByName(changed.where(both).select(*columns))
        .unionByName(added.withColumn("file", F.col("file") + files))
    )


def _nodes(index: DataFrame, tree: Tree) -> list[DataFrame]:
    """The tree's levels from the lowest: ``file, node, hash``, where a node's
    hash is that of its children's in order of offset."""

    def above(children: DataFrame, order: str, node: Column) -> DataFrame:
        # A node has at most ``fanout`` children, or the records that start in its bytes.
        listed = F.sort_array(F.collect_list(F.struct(order, "hash")))
        return stored(
            children.groupBy("file", node.alias("node")).agg(listed.alias("children"))
            .select("file", "node", F.sha2(F.to_json("children"), 256).alias("hash"))
        )

    lowest = index.select("file", "offset", F.concat_ws(":", "length", "record_sha256").alias("hash"))
    levels = [above(lowest, "offset", F.floor(F.col("offset") / tree.leaf_bytes))]
    for _ in range(tree.levels - 1):
        below = levels[-1].withColumnRenamed("node", "child")
        levels.append(above(below, "child", F.floor(F.col("child") / tree.fanout)))
    return levels


def audit(original: DataFrame, replica: DataFrame, tree: Tree = Tree()) -> DataFrame:
    """Records in which a replica differs from the original.

    Both are indexes with ``file, offset, length, record_sha256``. The hash
    trees' roots are compared first, then only the children of nodes that
    differ, level by level, and in the end the records in the lowest ranges
    that differ. Returns ``file``, ``offset``, ``fault`` (``altered``,
    ``missing`` in the replica or ``extra`` in it) and the two hashes. Equal
    copies give an empty result. Rows with a null ``file`` or ``offset`` are
    left out. Rows that repeat an offset are told apart by their hashes.
    """
    sides = [x.where("file is not null and offset is not null") for x in (original, replica)]
    levels = list(zip(*(_nodes(x, tree) for x in sides)))
    suspect = None
    for one, other in reversed(levels):
        if suspect is not None:
            inside = F.floor(F.col("node") / tree.fanout)
            one, other = (
                x.withColumn("parent", inside).join(suspect, ["file", "parent"], "left_semi").drop("parent") for x in (one, other)
            )
        both = one.join(other.withColumnRenamed("hash", "copy_hash"), ["file", "node"], "full")
        suspect = stored(both.where(~F.col("hash").eqNullSafe(F.col("copy_hash"))).select("file", F.col("node").alias("parent")))
    found = [
        x.withColumn("parent", F.floor(F.col("offset") / tree.leaf_bytes))
        .join(suspect, ["file", "parent"], "left_semi")
        .groupBy("file", "offset").agg(F.concat_ws(",", F.sort_array(F.collect_list("record_sha256"))).alias(name))
        for x, name in zip(sides, ("record_sha256", "replica_sha256"))
    ]
    fault = F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("record_sha256").isNull(), "extra").otherwise("altered")
    return (
        found[0].join(found[1], ["file", "offset"], "full")
        .where(~F.col("record_sha256").eqNullSafe(F.col("replica_sha256")))
        .select("file", "offset", fault.alias("fault"), "record_sha256", "replica_sha256")
    )
