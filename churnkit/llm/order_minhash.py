"""Order MinHash fingerprints, whose likeness follows edit distance."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import stored

MIXER = np.uint64(0x9E3779B97F4A7C15)
FINAL = np.uint64(0xD6E8FEB86659FD93)
LAST = np.uint32(0xFFFFFFFF)
# Ranks worked on at once; they stay in the processor's cache.
CELLS = 60_000
SCRATCH = np.empty(CELLS, dtype=np.uint32)


@dataclass(frozen=True)
class Sketch:
    """``tuples`` in a fingerprint, each of ``chosen`` k-mers of ``letters``
    code points."""

    letters: int = 8
    chosen: int = 2
    tuples: int = 32
    seed: int = 11
    factors: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        draw = np.random.default_rng(self.seed).integers(0, 2**31, self.tuples, dtype=np.uint32)
        object.__setattr__(self, "factors", draw * np.uint32(2) + np.uint32(1))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FINAL
    return values ^ (values >> np.uint64(29))


def order_minhash(text: str, sketch: Sketch = Sketch()) -> np.ndarray:
    """Fingerprint of a text: one 32-bit value for each tuple.

    Every k-mer is numbered by its earlier occurrences in the text and hashed
    with that number. For each tuple, the k-mers that come first in a random
    order of the hashes are chosen, put in text order, and hashed together. A
    text shorter than a k-mer counts as one k-mer.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    width = min(sketch.letters, len(codes))
    hashes, done = codes if width else np.zeros(1, dtype=np.uint64), 1
    while done < width:  # hashes of two parts, which may overlap, make that of the whole
        step = min(done, width - done)
        hashes = hashes[:-step] * MIXER + hashes[step:]
        done += step
    # Sorting hash and place as one number brings equal k-mers together in text order.
    places = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    order = _mixed(hashes) & ~places | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    kinds, place = order & ~places, (order & places).astype(np.int64)
    repeat = np.flatnonzero(kinds[1:] == kinds[:-1]) + 1
    if len(repeat):
        fresh = np.ones(len(kinds), dtype=bool)
        fresh[repeat] = False
        starts = np.flatnonzero(fresh)
        number = repeat - starts[np.searchsorted(starts, repeat) - 1]
        kinds[repeat] = _mixed(kinds[repeat] + number.astype(np.uint64) * MIXER)
    kinds = _mixed(kinds)
    short = (kinds >> np.uint64(32)).astype(np.uint32)
    chosen = np.empty((min(sketch.chosen, len(kinds)), sketch.tuples), dtype=np.int64)
    step = max(1, CELLS // len(kinds))
    room = SCRATCH if len(kinds) <= CELLS else np.empty(len(kinds), dtype=np.uint32)
    for at in range(0, sketch.tuples, step):
        factors = sketch.factors[at : at + step, None]
        ranks = room[: len(factors) * len(kinds)].reshape(len(factors), -1)
        np.multiply(short, factors, out=ranks)
        for nth in chosen:
            nth[at : at + step] = first = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), first] = LAST
    chosen = np.take_along_axis(chosen, place[chosen].argsort(axis=0), axis=0)
    out = np.zeros(sketch.tuples, dtype=np.uint64)
    for nth in chosen:
        out = _mixed(out + kinds[nth])
    return (out >> np.uint64(32)).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of tuples in which two fingerprints agree, 0 to 1."""
    return float((one == other).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter of code points replaced by the first as
    many of ``following``, or all of them if there are fewer."""
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


ROW = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ("edge", pa.int32()), ("edge_text", pa.string()), ("part", pa.int32()),
])
DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
       "near_edited double, near_next double, edge int, edge_text string, part int")


def _compared(doc_id, text: str, mark: np.ndarray, following: str, next_mark: np.ndarray, sketch: Sketch) -> tuple:
    other = edited(text, following)
    other_mark = order_minhash(other, sketch)
    spell = lambda m: m.astype(">u4").tobytes().hex()
    digest = hashlib.sha256(other.encode()).hexdigest()
    return (doc_id, len(text), digest, spell(mark), spell(other_mark), likeness(mark, other_mark), likeness(mark, next_mark), None, None, None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ROW)], schema=ROW)


def _in_order(sketch: Sketch):
    """Compare each text with the next one of its partition. The first and the
    last text, whose neighbours are elsewhere, are passed on whole
    with the partition's number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, TaskContext.get().partitionId()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                mark = order_minhash(text, sketch)
                if held is None:
                    out.append((doc_id, *[None] * 6, 0, text, number))
                else:
                    out.append(_compared(*held, text, mark, sketch))
                held = (doc_id, text, mark)
            if out:
                yield _batch(out)
        if held is not None:
            yield _batch([(held[0], *[None] * 6, 1, held[1], number)])

    return rows


def _at_edges(sketch: Sketch):
    """Compare the last text of a partition with the first of the next one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, *texts in zip(*(c.to_pylist() for c in batch.columns)):
                marks = [order_minhash(t, sketch) for t in texts]
                yield _batch([_compared(doc_id, texts[0], marks[0], texts[1], marks[1], sketch)])

    return rows


def fingerprint_documents(docs: DataFrame, sketch: Sketch = Sketch()) -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The edited copy ends in the start of the next document by ``doc_id`` (null
    last; after the last comes the first; equal ids in order of a hash of the
    text), see :func:`edited`. One row for each row of ``docs``: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint``
    as hex, ``near_edited`` and ``near_next``, the likeness of the text's
    fingerprint to the edited copy's and the next document's. A null text
    counts as empty. Other columns are ignored.

    Documents are dealt out in ranges of ``doc_id``, so neighbours meet in a
    task. Only the two texts at the ends of each range go on to a second step,
    where the last one of a range is joined to the first of the next.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_last())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    )
    marked = stored(ordered.mapInArrow(_in_order(sketch), DDL))
    firsts = marked.where("edge = 0").select(F.col("part").alias("next"), F.col("edge_text").alias("next_text"))
    # One number for each partition; the texts are joined to them afterwards.
    numbers = marked.where("edge = 0").select("part")
    order = Window.orderBy("part")
    following = numbers.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next"))
    edges = (
        marked.where("edge = 1").select("part", "doc_id", "edge_text")
        .join(following, "part").join(firsts, "next")
        .select("doc_id", "edge_text", "next_text")
        .mapInArrow(_at_edges(sketch), DDL)
    )
    return marked.where("edge is null").unionByName(edges).drop("edge", "edge_text", "part")
