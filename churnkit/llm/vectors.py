"""Near-duplicate vectors, found by sorted passes over random hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.shared import key_runs, run_starts, stored


@dataclass(frozen=True)
class Passes:
    """A pass sorts the vectors by ``bits`` random hashes and compares each
    with the ``window`` that follow it.

    There are ``passes`` of them at first and as many again; from then on a
    label gets as many more as it has had, until those add less than the share
    ``missed`` of all vectors linked in it. Groups are compared in blocks of
    ``block`` vectors.
    """

    cosine: float = 0.98
    passes: int = 6
    bits: int = 48
    window: int = 64
    missed: float = 0.05
    block: int = 4096
    seed: int = 5


KIND = ["label", "width"]
KEYED = "label string, width int, vec_id long, embedding array<double>, keys array<long>"


def _unit(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """One row for each labelled vector that has a direction, with a digest of
    its numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return (
        vectors.select("vec_id", F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where("vec_id is not null and label is not null and embedding is not null")
        .where(~bad & some)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("vector"))
        .select("vec_id", "vector.*", F.size("vector.embedding").alias("width"))
        .withColumn("digest", F.struct(F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two")))
    )


def _sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = [(*kind, len(same), _unit(same["embedding"].tolist()).sum(axis=0)) for kind, same in part.groupby(KIND)]
        yield pd.DataFrame(rows, columns=[*KIND, "rows", "total"])


def _centres(vectors: DataFrame, least: int) -> DataFrame:
    """Mean direction of every label with more than ``least`` vectors."""
    sums = vectors.select(*KIND, "embedding").mapInPandas(_sums, "label string, width int, rows long, total array<double>")
    means = (
        sums.select(*KIND, "rows", F.posexplode("total").alias("at", "total"))
        .groupBy(*KIND, "at").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        .where(F.col("rows") > least)
        .select(*KIND, F.struct("at", F.round(F.col("total") / F.col("rows"), 9).alias("mean")).alias("part"))
    )
    return means.groupBy(*KIND).agg(F.sort_array(F.collect_list("part")).alias("parts")).select(*KIND, F.col("parts.mean").alias("centre"))


def _directions(table: pa.Table, start: int, end: int) -> np.ndarray:
    """Unit vectors of some rows of a table, which are equally long."""
    lists = table.column("embedding").slice(start, end - start).combine_chunks()
    matrix = lists.flatten().to_numpy().reshape(end - start, -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sort_keys(settings: Passes, start: int, count: int):
    """Add ``keys``: for each of ``count`` passes the vector's hashes as one
    number. A hash tells on which side of a random plane through the label's
    centre the vector lies, so it also parts vectors that all point nearly the
    same way."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(settings.bits - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                same = pa.Table.from_batches([batch]).take(pa.array(np.flatnonzero(widths == width))).combine_chunks()
                lean, centre = _directions(same, 0, len(same)), same.column("centre").combine_chunks()
                lean[centre.is_valid().to_numpy(zero_copy_only=False)] -= centre.flatten().to_numpy().reshape(-1, width)
                keys = np.empty((len(same), count), dtype=np.int64)
                for number in range(count):
                    planes = np.random.default_rng((settings.seed, int(width), start + number)).standard_normal((int(width), settings.bits))
                    keys[:, number] = (lean @ planes > 0) @ weights
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, count, dtype=np.int32)), pa.array(keys.ravel()))
                yield from same.drop_columns(["centre"]).append_column("keys", lists).to_batches()

    return keyed


def _near_pairs(unit: np.ndarray, settings: Passes) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked vectors at most a window apart in the given order.

    A pair is left out if the first vector linked to the one is linked to the
    other too; so a dense run gives a chain, not all its pairs.
    """
    size = settings.window
    blocks = -(-len(unit) // size)
    padded = np.zeros(((blocks + 1) * size, unit.shape[1]))
    padded[: len(unit)] = unit
    cut = padded.reshape(blocks + 1, size, -1)
    near = np.concatenate([cut[:-1] @ cut[:-1].transpose(0, 2, 1), cut[:-1] @ cut[1:].transpose(0, 2, 1)], axis=2) >= settings.cosine
    shift = np.arange(2 * size) - np.arange(size)[:, None]
    near &= (shift > 0) & (shift <= size)
    block, row, column = np.nonzero(near)
    one, other = block * size + row, block * size + column
    first = block * size + near.argmax(axis=2)[block, row]
    known = (first < other) & near[np.minimum(first // size, blocks - 1), first % size, other - first // size * size]
    return one[~known], other[~known]


def _window_links(settings: Passes):
    """Compare each vector of a sorted stream with those that follow it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            part = pa.Table.from_batches([*held, batch])
            held = part.slice(max(0, len(part) - settings.window)).to_batches()
            ids = part.column("vec_id").to_numpy()
            cuts = run_starts(*(part.column(c).to_numpy() for c in ("number", "label", "width")))
            for start, end in zip(cuts[:-1], cuts[1:]):
                for at in range(start, end - 1, 8192):  # bounds the tables of products
                    one, other = _near_pairs(_directions(part, at, min(end, at + 8192 + settings.window)), settings)
                    if len(one):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at + one]), pa.array(ids[at + other])], names=["a", "b"])

    return link


def _tied(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links the lowest row that it is
    tied to over any number of links; columns without links get -1."""
    rows, none = np.arange(len(near)), len(near)
    while True:
        columns = np.where(near, rows[:, None], none).min(axis=0)
        lower = np.minimum(rows, np.where(near, columns, none).min(axis=1))
        if (lower == rows).all():
            return rows, np.where(columns == none, -1, columns)
        rows = lower


def _compared(settings: Passes):
    """Links between the vectors of one or two blocks of each team, from a
    stream sorted by team and blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["team", "low", "high"]):
            ids, copies, own, low, high = (table.column(c).to_numpy() for c in ("vec_id", "copies", "own", "low", "high"))
            cuts = run_starts(table.column("team").to_numpy(), low, high)
            found = []
            for start, end in zip(cuts[:-1], cuts[1:]):
                unit = _directions(table, start, end)
                one = np.flatnonzero(own[start:end] == low[start])
                within = low[start] == high[start]
                other = one if within else np.flatnonzero(own[start:end] == high[start])
                links = np.zeros(end - start, dtype=np.int64)
                for at in range(0, len(one) if len(other) else 0, 512):
                    rows = one[at : at + 512]
                    near = unit[rows] @ unit[other].T >= settings.cosine
                    if within:
                        near[np.arange(len(rows)), at + np.arange(len(rows))] = False
                    else:
                        links[other] += copies[start + rows] @ near
                    links[rows] += near @ copies[start + other]
                    lowest, reached = _tied(near)
                    met = reached >= 0
                    ends = np.append(rows, other[met]), np.append(rows[lowest], rows[reached[met]])
                    tied = ends[0] != ends[1]
                    found.append((ids[start + ends[0][tied]], np.zeros(tied.sum(), dtype=np.int64), ids[start + ends[1][tied]]))
                some = np.flatnonzero(links)
                found.append((ids[start + some], links[some], ids[start + some]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["vec_id", "links", "tied"])

    return compare


def _within_teams(teams: DataFrame, settings: Passes) -> DataFrame:
    """Compare all vectors with the same ``team``, two blocks at a time.

    ``teams`` has ``vec_id, embedding, copies, team``. Returns rows of
    ``vec_id``, ``links`` (to be summed) and ``tied``, a vector of its group.
    """
    sizes = teams.groupBy("team").agg(F.ceil(F.count("*") / settings.block).cast("int").alias("blocks"))
    spread = (
        teams.join(sizes, "team")
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("team", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "vec_id", "embedding", "copies", "own")
    )
    pairs = ["team", "low", "high"]
    dealt = spread.repartition(*pairs).sortWithinPartitions(*pairs)
    return stored(dealt.mapInArrow(_compared(settings), "vec_id long, links long, tied long"))


def _pass_groups(distinct: DataFrame, settings: Passes) -> DataFrame:
    """Groups ``node, component`` of the pairs that sorted passes find."""
    order = ["number", *KIND, "key", "vec_id"]
    rows = stored(
        distinct.join(_centres(distinct, settings.window), KIND, "left").select(*KIND, "vec_id", "embedding", "centre")
    )
    kinds = distinct.select(F.col("vec_id").alias("node"), *KIND)
    groups = before = None
    start, count = 0, settings.passes
    while True:
        keyed = stored(rows.mapInArrow(_sort_keys(settings, start, count), KEYED))
        passes = keyed.select(*KIND, "vec_id", "embedding", F.posexplode("keys").alias("number", "key"))
        ranged = passes.repartitionByRange(*order).sortWithinPartitions(*order)
        links = ranged.mapInArrow(_window_links(settings), "a long, b long")
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = stored(connected_components(links))
        linked = stored(groups.join(kinds, "node").groupBy(*KIND).agg(F.count("*").alias("linked")))
        if before is not None:
            gain = F.col("linked") - F.coalesce("earlier", F.lit(0))
            growing = stored(
                linked.join(before.withColumnRenamed("linked", "earlier"), KIND, "left")
                .where(gain > settings.missed * F.col("linked")).select(*KIND)
            )
            if growing.isEmpty():
                return groups
            rows = rows.join(growing, KIND, "left_semi")
        before, start = linked, start + count
        count = start


def near_vectors(vectors: DataFrame, settings: Passes = Passes(), exact: bool = False) -> DataFrame:
    """Groups of vectors with equal labels linked by a cosine of at least
    ``settings.cosine`` in double precision.

    ``vectors`` has ``vec_id, label, embedding``. Returns one row for each row
    of it: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (true for
    that one). Vectors that are null, zero or hold null or non-finite numbers,
    and those without a label, link with nothing; so do vectors of different
    lengths. Rows that repeat a ``vec_id`` count as one vector.

    Equal vectors are compared once and counted as often as they occur. In
    every pass the vectors are sorted by their hashes and each is compared
    with a bounded window. Verified pairs of all passes are united into
    groups; then all vectors of a group are compared, block by block, so that
    links which no window caught are counted too. As each step doubles the
    passes, the share of links it adds tells what was missing before it; labels
    in which it is still large get more. Groups that no window links stay apart.

    With ``exact``, all different vectors of a label are compared in blocks
    instead. No link is missed, but the work grows with the square of the
    largest label.
    """
    usable = stored(_usable(vectors))
    same = [*KIND, "digest"]
    classes = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = stored(
        usable.join(classes.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id").select("vec_id", *KIND, "embedding", "copies")
    )
    if exact:
        teams = distinct.join(distinct.groupBy(*KIND).agg(F.min("vec_id").alias("team")), KIND)
        found = _within_teams(teams.drop(*KIND), settings)
        groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tied").alias("b")))
    else:
        groups = _pass_groups(distinct, settings)
        members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
        teams = distinct.join(members.select(F.col("node").alias("vec_id"), F.col("component").alias("team")), "vec_id")
        found = _within_teams(teams.drop(*KIND), settings)
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    results = (
        classes.join(links, "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            *same, F.coalesce("component", "first_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    by_vector = usable.select("vec_id", *same).join(results, same).select("vec_id", "n_links", "component_id")
    return (
        vectors.select("vec_id")
        .join(by_vector, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("vec_id"))
    )
