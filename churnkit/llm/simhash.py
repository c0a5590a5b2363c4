"""SimHash near-duplicate detection with one-wildcard segment variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.shared import free_name, key_runs, run_starts, stored

SEED = 42
HALF = 32


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Each shingle of ``shingle_words`` words (fewer words: all of
    them) is hashed with XXH64; a bit of the result is set if more than half
    of the hashes have it. A null text or one without words gives 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`text_fingerprint`."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text)


def _variants(value: Column) -> Column:
    """One row for each half of the fingerprint and each bit of that half,
    with the bit cleared. Halves that differ in one bit at most share one."""
    halves = [value.bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(value, HALF)]
    return F.explode(
        F.array(*[
            half.bitwiseAND(F.lit(((1 << HALF) - 1) ^ (1 << bit))).bitwiseOR(F.lit((side * HALF + bit) << HALF))
            for side, half in enumerate(halves)
            for bit in range(HALF)
        ])
    )


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all values within ``max_bits`` of each other as the
    full set of pairs would, one for each value reached."""
    rest = values
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                yield from ((int(one), int(x)) for x in found)
                queue.extend(found)
                rest = rest[~near]


def _link_runs(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["variant"]):
            values = table.column("fingerprint").to_numpy().view(np.uint64)  # signed numbers would lose the sign bit's count
            cuts = run_starts(table.column("variant").to_numpy())
            sizes = np.diff(cuts)
            two = cuts[:-1][sizes == 2]
            near = np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits
            a, b = [values[two][near]], [values[two + 1][near]]
            for k in np.flatnonzero(sizes > 2):
                pairs = np.array(list(_forest(np.unique(values[cuts[k] : cuts[k + 1]]), max_bits)), dtype=np.uint64).reshape(-1, 2)
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return link


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect every two of the distinct values in column
    ``fingerprint`` that differ in ``max_bits`` bits or fewer.

    Of two halves, one differs in at most one bit when at most three bits
    differ in all. So each fingerprint is indexed under its halves with one
    bit left out, equal variants meet, and the full distance is checked. A run
    of equal variants yields a forest of links, not all its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one free bit each find up to 3 differing bits")
    keyed = distinct.select("fingerprint", _variants(F.col("fingerprint")).alias("variant"))
    return (
        keyed.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_link_runs(max_bits), "a long, b long")
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *more: Column) -> DataFrame:
    """Rows of ``docs`` with ``fingerprint``, ``root`` (one for each group),
    ``component_id`` and the columns in ``more``."""
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), *more))
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_fingerprints(classes, max_bits))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` reachable over
    links. Null and wordless texts have fingerprint 0 and are linked like any
    other. A group in which every ``doc_id`` is null has a null component. An
    empty table gives an empty result; other columns are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with
    the smallest ``doc_id``. Of rows that repeat it in a group, the one with the
    smallest fingerprint and then the smallest hash of its columns stays; in
    different groups, each stays. Documents without a ``doc_id`` stay, since
    nothing names them."""
    row = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    groups = stored(_grouped(docs, shingle_words, max_bits, row.alias("row_hash")))
    kept = groups.where("doc_id is not null").groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint", "row_hash")).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_hash").alias("kept_hash"))
    mark = free_name(docs)
    marked = docs.withColumn(mark, row)
    same = (marked["doc_id"] == kept["kept_id"]) & (marked[mark] == kept["kept_hash"])
    named = marked.join(kept, same, "left_semi")
    if not groups.groupBy("doc_id", "row_hash").count().where("count > 1 and doc_id is not null").isEmpty():
        named = named.dropDuplicates(["doc_id", mark])  # moves whole texts, so only where rows are repeated
    named = named.drop(mark)
    return named.unionByName(docs.where(docs["doc_id"].isNull()))
