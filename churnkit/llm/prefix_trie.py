"""The trie of conversations that begin with the same turns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import run_starts, stored

NODE = ["depth", "key_a", "key_b"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1 on.

    Returns ``conv_id, place, role, text``, and ``block`` and ``row``, which
    put the stored turns in order. Turns are ordered by ``turn``, null first,
    and where it repeats by a hash of role and text; null roles and texts
    become empty. Rows without ``conv_id`` are left out, and so are other
    columns. Sorted blocks are numbered by themselves, so that a conversation
    of any length is spread over many tasks.
    """
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", "turn", "tie"]
    rows = told.withColumn("tie", F.xxhash64("role", "text")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("row")))
    rows = rows.withColumn("block", F.shiftright("row", 33))
    return running(rows, {"place": (F.lit(1), F.sum, Column.__add__)})


def running(rows: DataFrame, totals: dict[str, tuple[Column, Callable, Callable]]) -> DataFrame:
    """``rows`` with running totals over each conversation.

    ``totals`` gives for each new column what is totalled, the aggregate and
    how two totals are put together. Totals run within the blocks that the rows
    were sorted in. Only the first conversation of a block can have begun in an
    earlier one, so what is carried over is at most one row for each block.
    """
    group = ["conv_id", "block"]
    blocks = rows.groupBy(*group).agg(*[total(value).alias(name) for name, (value, total, _) in totals.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*group, F.count("*").over(earlier).alias("_blocks"), *[total(name).over(earlier).alias(f"_{name}") for name, (_, total, _) in totals.items()])
    so_far = Window.partitionBy(*group).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(F.broadcast(carried.where("_blocks > 0").drop("_blocks")), group, "left")
    return found.select(
        *[c for c in rows.columns if c not in totals],
        *[both(total(value).over(so_far), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name, (value, total, both) in totals.items()],
    )


def _ends(whole: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of the conversations
    that end in each node. Sorted blocks write their parts of a list first, so
    that a node with very many ends is left with a few long pieces."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = run_starts(*(batch.column(c).to_numpy() for c in NODE))
            ids = list(map(str, batch.column("conv_id").to_pylist()))
            texts = pa.array([",".join(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.string())
            firsts = batch.take(pa.array(cuts[:-1]))
            yield pa.RecordBatch.from_arrays([*firsts.columns, texts], names=[*firsts.schema.names, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, done = None, None, []

        def found() -> pa.RecordBatch:
            columns = zip(*done) if done else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[*NODE, "ends_sha256"])

        for batch in batches:
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if node == last:
                    state.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, state.hexdigest()))
                last, state = node, hashlib.sha256(ids.encode())
            yield found()
            done = []
        if last:
            done.append((*last, state.hexdigest()))
            yield found()

    order = [*NODE, "conv_id"]
    pieces = whole.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(write, "depth long, key_a long, key_b long, conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, from the textless root down.

    A node stands for a distinct sequence of first turns (role and text); the
    conversations that begin with it are its members. ``conversations`` may
    name, by ``conv_id``, conversations of which some have no turns; these end
    in the root. See :func:`number_turns` for nulls and repeated turns. Without
    any conversation there is no node.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree), ``saved_tokens`` (bytes of text that the subtree need not repeat,
    as each node is kept once for all members) and ``ends_sha256`` (of the
    members that end in the node).

    Equal conversations are first collapsed into one weighted sequence. A
    sequence that is no proper prefix of another is a leaf. Every prefix of a
    sequence then adds the sequence's weight to its node. The bytes below a node
    are what its sequences have left from there on; each byte counts once for
    every member less once for the sequence that has the node's smallest id.
    """
    long = lambda c: F.col(c).cast("long").alias(c)
    sides = [F.xxhash64(F.lit(side), "place", "role", "text").alias(f"turn_{side}") for side in ("a", "b")]
    placed = stored(number_turns(turns).select(long("conv_id"), "block", "row", "place", F.octet_length("text").cast("long").alias("size"), *sides))
    whole = placed.groupBy("conv_id").agg(
        F.count("*").alias("depth"), F.bit_xor("turn_a").alias("key_a"), F.bit_xor("turn_b").alias("key_b"), F.sum("size").alias("total")
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(long("conv_id")).distinct()
        turnless = named.join(placed, "conv_id", "left_anti")
        whole = whole.unionByName(turnless.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "total")]))
    whole = stored(whole)
    sequences = stored(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("total").alias("total")))

    xor = F.bit_xor, Column.bitwiseXOR
    prefixes = running(
        placed.join(sequences.select("conv_id"), "conv_id", "left_semi"),
        {"key_a": (F.col("turn_a"), *xor), "key_b": (F.col("turn_b"), *xor), "through": (F.col("size"), F.sum, Column.__add__)},
    ).select(
        "conv_id", F.col("place").alias("depth"), "key_a", "key_b", (F.col("through") - F.col("size")).alias("before"),
        F.col("key_a").bitwiseXOR(F.col("turn_a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("turn_b")).alias("parent_b"),
    )
    nothing = [F.lit(0).cast("long").alias(c) for c in (*NODE, "before")]
    unnamed = [F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")]
    prefixes = stored(prefixes.unionByName(sequences.select("conv_id", *nothing, *unnamed)))

    continued = prefixes.where("parent_a is not null").select((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    leaves = sequences.join(continued.distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.first("before").alias("before"))
    owned = owners.groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    weighted = sequences.drop(*NODE).join(leaves, "conv_id", "left").join(owned, "conv_id", "left")
    left = F.col("total") - F.col("before")
    once = F.col("total") - F.greatest("before", F.coalesce("owned_from", "total"))
    nodes = stored(
        prefixes.join(weighted, "conv_id")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
            F.sum(F.col("weight") * left - once).alias("saved_tokens"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        )
    )
    above = ["above", "parent_a", "parent_b"]
    parents = nodes.select(F.col("depth").alias("above"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    found = (
        nodes.withColumn("above", F.col("depth") - 1)
        .join(parents, above, "left")
        .join(children.agg(F.count("*").alias("n_children")), NODE, "left")
        .join(_ends(whole), NODE, "left")
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
