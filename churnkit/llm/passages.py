"""Repeated passages across documents, found by collinear chaining of seeds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.packed import pack, unpack_all
from churnkit.llm.shared import free_name, key_runs, run_starts, stored, tidy
from churnkit.session import broadcast_if_small

BLOCK = 64
NEAR = 4  # words on either side of a seed that are compared first
REACH = 32  # words on either side of lone matches that are compared at first
MIXER = np.uint64(0x9E3779B97F4A7C15)
BUCKET_BYTES = 1 << 21  # of text in a bucket, on average
MOST_TASKS = 10_000
HELD = 1 << 18  # seeds that a task holds before it deals them out
CROWD = 16  # seeds of one kind among them that go to the bucket of all texts
SEEDS = (np.uint64, np.int64, np.int32, np.uint32)  # seed, document, place, nearby words
MATCHES = (np.int64, np.int64, np.int32, np.int32, np.uint32)  # document, source, their places, nearby words that differ
CHAINS = "doc_id long, chain int, start int, stop int, source_id long, source_start int, source_stop int, anchors binary"


@dataclass(frozen=True)
class Settings:
    """``seed_words`` in a seed and ``window`` seeds of which one is chosen,
    so that every copied run of ``seed_words + window - 1`` words holds a
    chosen seed. Pairs are made of the fewer seeds chosen by ``pair_window``,
    so that they span more words. A passage has ``min_words`` words or more, of which
    ``min_similarity`` agree. ``gap_cost`` is taken off a chain's score, which
    counts ``seed_words`` for each seed, for each word skipped on either side."""

    seed_words: int = 5
    window: int = 4
    pair_window: int = 16
    min_words: int = 50
    min_similarity: float = 0.8
    gap_cost: float = 0.05


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs without ASCII white space, A-Z in lower case."""
    return text.encode().lower().split() if text else []


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, given the words' hashes."""
    count = max(0, len(words) - size + 1)
    hashes = words[:count].copy()
    for i in range(1, size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIXER + words[i : count + i]
    return (hashes ^ (hashes >> np.uint64(32))) * MIXER


def _chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each window of neighbouring ones."""
    if not len(hashes):
        return np.empty(0, np.int64)
    width = min(window, len(hashes))
    lowest = _sliding(hashes, width, np.minimum)
    pad = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, lowest, pad]), width, np.maximum) == hashes)


def _neighbours(words: np.ndarray, places: np.ndarray, seed_words: int) -> np.ndarray:
    """4-bit hashes of the ``NEAR`` words before and after each seed in one
    number. Places outside the text have 0."""
    short = np.pad((1 + words % np.uint64(15)).astype(np.uint32), NEAR)
    near = np.zeros(len(places), dtype=np.uint32)
    for step in range(NEAR):
        near |= short[places + NEAR - 1 - step] << np.uint32(4 * step)
        near |= short[places + NEAR + seed_words + step] << np.uint32(4 * (NEAR + step))
    return near


def _surely_ends(differences: np.ndarray) -> np.ndarray:
    """Whether an alignment surely ends close to a seed on both sides, given
    the neighbours' hashes xor those in the other text. It does at a differing
    word that another one follows closely."""
    differ = (differences[:, None] >> np.arange(0, 32, 4, dtype=np.uint32)) & np.uint32(15) != 0
    return (differ[:, :NEAR].sum(axis=1) > 1) & (differ[:, NEAR:].sum(axis=1) > 1)


def seeds(words: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the chosen seeds of a text, given its words' hashes,
    and each two of the wider choice that follow each other as one more seed at
    the place of the first."""
    every = _run_hashes(words, settings.seed_words)
    alone, wide = _chosen(every, settings.window), _chosen(every, settings.pair_window)
    hashes = every[wide]
    mixed = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * MIXER + hashes[1:]
    pairs = (mixed ^ (mixed >> np.uint64(32))) * MIXER
    return np.append(alone, wide[:-1]), np.append(every[alone], pairs)


def _seed_buckets(settings: Settings, buckets: int):
    """Seeds of all texts, alone and in pairs, packed by bucket.

    Many texts may have a seed by chance; the pair leads to one that has more of
    the same passage. A seed that very many texts have would fill its bucket. So
    where a task holds more than ``CROWD`` of a kind, these are dealt into a
    bucket of the task's own, and only the first also goes on.
    """

    def deal(held: list[tuple]) -> pa.RecordBatch:
        seed, doc, place, near = map(np.concatenate, zip(*held))
        order = np.lexsort((place, doc, seed))
        columns = [c[order] for c in (seed, doc, place, near)]
        cuts = run_starts(columns[0])
        sizes = np.diff(cuts)
        crowded = np.repeat(sizes > CROWD, sizes)
        own = np.flatnonzero(crowded)
        crowded[cuts[:-1]] = False
        rest = np.flatnonzero(~crowded)
        bucket = ((columns[0][rest] >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = run_starts(bucket)
        parts = [(int(bucket[a]), rest[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        if len(own):
            parts.append((buckets + zlib.crc32(columns[1][own].tobytes()), own))
        names, rows = zip(*parts)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([pack([c[r] for c in columns]) for r in rows], pa.binary())], names=["bucket", "rows"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _word_hashes(words_of(text.as_py()))
                place, seed = seeds(words, settings)
                if len(place):
                    near = _neighbours(words, place, settings.seed_words)
                    held.append((seed >> np.uint64(16), np.full(len(place), doc_id), place.astype(np.int32), near))
                    size += len(place)
                if size >= HELD:
                    yield deal(held)
                    held, size = [], 0
        if held:
            yield deal(held)

    return rows


def _matches(seed: np.ndarray, doc: np.ndarray, place: np.ndarray, near: np.ndarray) -> list[np.ndarray]:
    """Each seed of a document joined to the first document that has it, and to
    the nearest earlier one. Where a document repeats a seed, its places are
    joined to those in the other document in turn, so that texts which repeat a
    word or a line all along meet in few chains."""
    order = np.lexsort((place, doc, seed))
    order = order[run_starts(*(c[order] for c in (seed, doc, place)))[:-1]]  # rows may repeat a document
    seed, doc, place, near = (c[order] for c in (seed, doc, place, near))
    begins = run_starts(seed, doc)  # of the places of one seed in one document
    sizes = np.diff(begins)
    run = np.repeat(np.arange(len(sizes)), sizes)
    seeds_begin = run_starts(seed)
    first = np.repeat(run[seeds_begin[:-1]], np.diff(seeds_begin))
    turn = np.arange(len(seed)) - begins[run]
    one = np.concatenate([np.flatnonzero(run > first), np.flatnonzero(run > first + 1)])
    source = np.append(first[run > first], run[run > first + 1] - 1)
    other = begins[source] + turn[one] % sizes[source]
    return [doc[one], doc[other], place[one], place[other], near[one] ^ near[other]]


def _match_parts(parts: int):
    """Matches in each bucket, packed by parts of the documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["bucket"]):
            cuts = run_starts(table.column("bucket").to_numpy())
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                found = _matches(*unpack_all(table.column("rows").slice(a, b - a).to_pylist(), SEEDS))
                part = ((found[0].astype(np.uint64) * MIXER >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((found[1], found[0], part))
                part, found = part[order], [c[order] for c in found]
                ends = run_starts(part) if len(part) else np.zeros(1, dtype=np.int64)
                packed = [pack([c[i:j] for c in found]) for i, j in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(part[ends[:-1]], pa.int64()), pa.array(packed, pa.binary())], names=["part", "rows"])

    return rows


def chains(places: np.ndarray, others: np.ndarray, settings: Settings) -> list[list[int]]:
    """Best-scoring chains of matches between two texts, as lists of indexes.

    Match i joins word ``places[i]`` of one text (ascending) to word
    ``others[i]`` of the other. Along a chain both ascend. The best chain that
    can precede a match is looked up in a Fenwick tree over the other text's
    places, which keeps the largest score; since the cost is linear in the
    words skipped, it is split into a part of each end. A match that no chain
    improves starts its own.
    """
    cost, gain = settings.gap_cost, float(settings.seed_words)
    order = np.unique(others, return_inverse=True)[1] + 1
    size = int(order.max())
    tree = [(-np.inf, -1)] * (size + 1)
    score, before = [0.0] * len(places), [-1] * len(places)
    waiting: list[int] = []
    for i in range(len(places)):
        if waiting and places[waiting[0]] != places[i]:
            _insert(tree, waiting, order, score, places, others, cost)
            waiting = []
        best, at = (-np.inf, -1), int(order[i]) - 1
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        reach = best[0] - cost * float(places[i] + others[i])
        score[i], before[i] = (gain + reach, best[1]) if reach > 0 else (gain, -1)
        waiting.append(i)
    used, found = [False] * len(places), []
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _insert(tree, matches, order, score, places, others, cost) -> None:
    for i in matches:
        value, at = (score[i] + cost * float(places[i] + others[i]), i), int(order[i])
        while at < len(tree):
            if value > tree[at]:
                tree[at] = value
            at += at & -at


def _needed_sources(doc: np.ndarray, place: np.ndarray, other: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, settings: Settings) -> np.ndarray:
    """Runs of matches with one source that no other source of the document
    makes up for, as one does that has all their seeds in the same order and
    about as far apart. Copies have many such sources in common."""
    needed = np.ones(len(firsts), dtype=bool)
    cuts = run_starts(doc[firsts]) if len(firsts) else np.zeros(1, dtype=np.int64)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a == 1:
            continue
        having: dict[int, list[dict[int, int]]] = {}
        for i in (a + np.argsort(-sizes[a:b], kind="stable")).tolist():
            run = slice(firsts[i], firsts[i] + sizes[i])
            mine = dict(zip(place[run].tolist(), other[run].tolist()))
            if any(_has_all(others, mine, settings) for others in having.get(next(iter(mine)), ())):
                needed[i] = False
                continue
            for at in mine:
                having.setdefault(at, []).append(mine)
    return needed


def _has_all(others: dict[int, int], mine: dict[int, int], settings: Settings) -> bool:
    if not mine.keys() <= others.keys():
        return False
    found, (first, *_, last) = [others[at] for at in mine], (*mine, *mine)
    spare = (1 - settings.min_similarity) * settings.min_words
    return all(x < y for x, y in zip(found, found[1:])) and abs(found[-1] - found[0] - last + first) <= spare


def _chain_rows(settings: Settings):
    """Chains of the matches of each two documents. A lone match goes if its
    alignment surely ends before it has ``min_words``."""
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    names = ["doc_id", "chain", "start", "stop", "source_id", "source_start", "source_stop", "anchors"]
    width = settings.seed_words

    def chained(doc: np.ndarray, source: np.ndarray, place: np.ndarray, other: np.ndarray, differences: np.ndarray) -> Iterator[tuple]:
        order = np.lexsort((other, place, source, doc))
        order = order[run_starts(*(c[order] for c in (doc, source, place, other)))[:-1]]  # a seed and its pair may match alike
        doc, source, place, other, differences = (c[order] for c in (doc, source, place, other, differences))
        cuts = run_starts(doc, source)
        firsts, sizes = cuts[:-1], np.diff(cuts)
        if width + 2 * NEAR < settings.min_words:
            kept = (sizes > 1) | ~_surely_ends(differences[firsts])
            firsts, sizes = firsts[kept], sizes[kept]
        needed = _needed_sources(doc, place, other, firsts, sizes, settings)
        for a, n in zip(firsts[needed].tolist(), sizes[needed].tolist()):
            x, y = place[a : a + n], other[a : a + n]
            straight = n == 1 or (np.ptp(x - y) == 0 and np.diff(x).max() * 2 * settings.gap_cost < width)
            for number, chain in enumerate([range(n)] if straight else chains(x, y, settings), a):
                chain = list(chain)
                anchors = np.stack([x[chain], y[chain]]).astype(np.int32)
                yield (int(doc[a]), number, int(x[chain[0]]), int(x[chain[-1]]) + width, int(source[a]),
                       int(y[chain[0]]), int(y[chain[-1]]) + width, anchors.tobytes())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["part"]):
            cuts = run_starts(table.column("part").to_numpy())
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                out = list(chained(*unpack_all(table.column("rows").slice(a, b - a).to_pylist(), MATCHES)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    return rows


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """16-bit hashes of the words of each text, in blocks of ``BLOCK``."""
    for batch in batches:
        ids, numbers, blocks = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = _word_hashes(words_of(text.as_py())).astype(np.uint16).tobytes()
            parts = range(0, len(data), 2 * BLOCK)
            blocks += [data[i : i + 2 * BLOCK] for i in parts]
            numbers += range(len(parts))
            ids += [doc_id] * len(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(blocks, pa.binary())],
            names=["text_id", "block", "words"],
        )


def align(one: np.ndarray, other: np.ndarray, anchors: np.ndarray, seed_words: int) -> tuple[int, int, int, int, int]:
    """Align two word sequences along a chain: ``start, stop`` in either and
    the number of words that agree.

    ``anchors`` holds the places of the chain's seeds in both sequences. Words
    between two seeds are compared one by one if there are as many on either
    side, and otherwise from both ends inward. The ends are carried on over
    equal words, and over a single differing word that equal words follow.
    """
    x, y = anchors
    start, other_start, same = int(x[0]), int(y[0]), 0
    stop, other_stop = start, other_start
    for i, j in zip(x.tolist(), y.tolist()):
        gap, other_gap = one[stop:i], other[other_stop:j]
        if len(gap) == len(other_gap):
            same += int((gap == other_gap).sum())
        elif len(gap) and len(other_gap):
            short = min(len(gap), len(other_gap))
            head = int(np.append(gap[:short] != other_gap[:short], True).argmax())
            tail = int(np.append(gap[::-1][: short - head] != other_gap[::-1][: short - head], True).argmax())
            same += head + tail
        # Seeds may overlap the ones before them, on one side by more.
        fresh = min(i + seed_words - max(stop, i), j + seed_words - max(other_stop, j))
        same += max(0, fresh)
        stop, other_stop = max(stop, i + seed_words), max(other_stop, j + seed_words)
    ahead, good = _extend(one[stop:], other[other_stop:])
    behind, good_behind = _extend(one[:start][::-1], other[:other_start][::-1])
    return start - behind, stop + ahead, other_start - behind, other_stop + ahead, same + good + good_behind


def _longest_run(one: np.ndarray, other: np.ndarray, anchors: np.ndarray, settings: Settings) -> tuple[int, int]:
    """First and last seed of the longest part of a chain in which enough words
    agree. A single seed always does."""
    width, keep = settings.seed_words, settings.min_similarity
    x, y = anchors
    gains = np.zeros(len(x))
    for n in range(1, len(x)):
        steps = int(x[n] - x[n - 1]), int(y[n] - y[n - 1])
        if min(steps) <= width:
            same = min(steps)
        else:
            gap, other_gap = one[x[n - 1] + width : x[n]], other[y[n - 1] + width : y[n]]
            same = width + (int((gap == other_gap).sum()) if len(gap) == len(other_gap) else 0)
        gains[n] = same - keep * max(steps)
    gains = gains.cumsum()
    best_after = np.maximum.accumulate(gains[::-1])  # ascending, from the last seed
    needed = gains - width * (1 - keep) - 1e-9
    last = len(x) - 1 - np.searchsorted(best_after, needed)
    first = int((x[last] - x).argmax())
    return first, int(last[first])


def _gains(one: np.ndarray, other: np.ndarray, settings: Settings) -> np.ndarray:
    """What carrying an alignment on adds for each number of words: those that
    agree less those that have to. Ends where differing words outnumber equal
    ones by more than a shortest passage may have."""
    equal = one[: len(other)] == other[: len(one)]
    votes = np.append(0, np.cumsum(2 * equal.astype(np.int64) - 1))
    fallen = votes < np.maximum.accumulate(votes) - (1 - settings.min_similarity) * settings.min_words
    votes = votes[: fallen.argmax() if fallen.any() else None]
    length = len(votes) - int(votes[::-1].argmax())
    gains = np.append(0, np.cumsum(equal[: length - 1] - settings.min_similarity))
    gains[1:][~equal[: length - 1]] = -np.inf  # an alignment ends at an equal word
    return gains


def _widened(one: np.ndarray, other: np.ndarray, found: tuple[int, int, int, int, float], settings: Settings) -> tuple[int, int, int, int, float]:
    """An alignment carried on at both ends over as many words as leave it
    similar enough."""
    start, stop, other_start, other_stop, similarity = found
    size = max(stop - start, other_stop - other_start)
    ahead = _gains(one[stop:], other[other_stop:], settings)
    behind = _gains(one[:start][::-1], other[:other_start][::-1], settings)
    spare = (similarity - settings.min_similarity) * size + 1e-9
    farthest = len(ahead) - 1 - np.searchsorted(np.maximum.accumulate(ahead[::-1]), -spare - behind)
    farthest[farthest < 0] = -len(ahead) - len(behind)
    back = int((farthest + np.arange(len(behind))).argmax())
    on = int(farthest[back])
    if on < 0 or back + on == 0:
        return found
    same = similarity * size + behind[back] + ahead[on] + settings.min_similarity * (back + on)
    return start - back, stop + on, other_start - back, other_stop + on, float(same / (size + back + on))


def _promising(words: np.ndarray, one: np.ndarray, other: np.ndarray, limits: tuple[np.ndarray, ...], settings: Settings) -> np.ndarray:
    """Whether lone matches lie in a run of ``min_words`` words of which enough
    agree. ``limits`` are the first and last places of both texts in ``words``."""
    size = settings.min_words
    steps = np.arange(settings.seed_words - size, size)
    low, high = np.maximum(limits[0] - one, limits[2] - other), np.minimum(limits[1] - one, limits[3] - other)
    here, there = (words[np.clip(at[:, None] + steps, 0, len(words) - 1)] for at in (one, other))
    equal = (here == there) & (steps >= low[:, None]) & (steps < high[:, None])
    sums = np.pad(np.cumsum(equal, axis=1, dtype=np.int32), ((0, 0), (1, 0)))
    return (sums[:, size:] - sums[:, :-size]).max(axis=1) >= settings.min_similarity * size - 1e-9


def alignments(one: np.ndarray, other: np.ndarray, anchors: np.ndarray, settings: Settings) -> Iterator[tuple[int, int, int, int, float]]:
    """Alignments along a chain in which enough words agree: ``start, stop`` in
    either text and the similarity.

    A chain may join passages that have other words between them. If it does
    not agree as a whole, its longest part that does is taken, and what lies
    before and behind is judged by itself.
    """
    waiting = [anchors]
    while waiting:
        chain = waiting.pop()
        start, stop, other_start, other_stop, same = align(one, other, chain, settings.seed_words)
        similarity = same / max(stop - start, other_stop - other_start)
        if similarity >= settings.min_similarity:
            yield _widened(one, other, (start, stop, other_start, other_stop, similarity), settings)
            continue
        first, last = _longest_run(one, other, chain, settings)
        if last - first + 1 < chain.shape[1]:
            parts = chain[:, :first], chain[:, first : last + 1], chain[:, last + 1 :]
            waiting += [part for part in parts if part.shape[1]]
        else:  # it agrees without the words that its ends were carried on over
            (a, b), (c, d) = chain[:, 0], chain[:, -1] + settings.seed_words
            *_, same = align(one[a:c], other[b:d], chain - chain[:, :1], settings.seed_words)
            yield _widened(one, other, (int(a), int(c), int(b), int(d), same / max(c - a, d - b)), settings)


def _extend(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    length = min(len(one), len(other))
    equal = one[:length] == other[:length]
    at = good = 0
    while at < length:
        if equal[at]:
            good += 1
            at += 1
        elif equal[at + 1 : at + 5].all() and at + 5 <= length:
            at += 1
        else:
            break
    return at, good


def _ends(
    words: np.ndarray, one: np.ndarray, other: np.ndarray, room: np.ndarray, step: int, reach: int = REACH
) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_extend` from many places at once: from ``one`` and ``other`` in
    ``words`` over ``room`` words at most, onward or back by ``step``. Looks
    ``reach`` words ahead, and further where the alignment does not end there."""
    ahead = np.arange(reach + 4)
    here, there = (words[np.clip(at[:, None] + step * ahead, 0, len(words) - 1)] for at in (one, other))
    equal = (here == there) & (ahead < room[:, None])
    carried = equal[:, 1:-3] & equal[:, 2:-2] & equal[:, 3:-1] & equal[:, 4:]
    equal = equal[:, :reach]
    ends = ~equal & ~carried
    at = ends.argmax(axis=1)
    good = (equal & (ahead[:reach] < at[:, None])).sum(axis=1)
    longer = np.flatnonzero(~ends.any(axis=1))
    if len(longer):
        at[longer], good[longer] = _ends(words, one[longer], other[longer], room[longer], step, 4 * reach)
    return at, good


def _joined(parts: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all binary values of a column, one after the other."""
    return np.frombuffer(b"".join(parts.to_pylist()), dtype=kind)


def _aligned_rows(settings: Settings):
    """Alignments of ``min_words`` or more along chains, from rows in order of
    ``doc_id, chain, side, block``. Lone matches are looked over together, and
    only those that may have a passage around them are aligned."""
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
    names = ["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "similarity"]
    width = settings.seed_words

    def batch_of(columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["doc_id", "chain"]):
            keys = ("doc_id", "chain", "side", "block")
            once = run_starts(*(table.column(c).to_numpy() for c in keys))[:-1]
            if len(once) < table.num_rows:  # rows that repeat a doc_id
                table = table.take(once)
            doc, chain, side, block = (table.column(c).to_numpy() for c in keys)
            source = table.column("source_id").to_numpy()
            words = _joined(table.column("words"), np.uint16)
            at = np.append(0, np.cumsum(pc.binary_length(table.column("words")).to_numpy() // 2))
            cuts = run_starts(doc, chain)
            middle = cuts[:-1] + np.add.reduceat(side == 0, cuts[:-1])
            marks = table.column("anchors").take(cuts[:-1])
            size = pc.fill_null(pc.binary_length(marks), 0).to_numpy()
            full = (middle > cuts[:-1]) & (middle < cuts[1:]) & (size > 0)

            long = full & (size > 8)
            lone = np.flatnonzero(full & (size == 8))
            if len(lone):
                a, m, b = cuts[lone], middle[lone], cuts[lone + 1]
                x, y = _joined(marks.take(lone), np.int32).reshape(-1, 2).astype(np.int64).T
                one, other = x - block[a] * BLOCK + at[a], y - block[m] * BLOCK + at[m]
                ahead, _ = _ends(words, one + width, other + width, np.minimum(at[m] - one, at[b] - other) - width, 1)
                behind, _ = _ends(words, one - 1, other - 1, np.minimum(one - at[a], other - at[m]), -1)
                long[lone] = (width + ahead + behind >= settings.min_words) | _promising(words, one, other, (at[a], at[m], at[m], at[b]), settings)

            out = []
            long = np.flatnonzero(long)
            for a, m, b, mark in zip(cuts[long].tolist(), middle[long].tolist(), cuts[long + 1].tolist(), marks.take(long).to_pylist()):
                low = np.array([block[a], block[m]], dtype=np.int64) * BLOCK
                anchors = np.frombuffer(mark, dtype=np.int32).reshape(2, -1) - low[:, None]
                for start, stop, other_start, other_stop, similarity in alignments(words[at[a] : at[m]], words[at[m] : at[b]], anchors, settings):
                    if stop - start < settings.min_words:
                        continue
                    out.append((doc[a], start + low[0], stop + low[0], source[a], other_start + low[1], other_stop + low[1], similarity))
            if out:
                yield batch_of(zip(*out))

    return rows


def repeated_passages(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Passages of a document that documents with smaller ``doc_id`` also hold.

    One row for each passage: ``doc_id``, its words ``passage_start`` up to
    ``passage_end`` (from 0, end excluded), and the longest stretch of it that
    one other document holds: ``source_id`` with words ``source_start`` up to
    ``source_end`` there, its length ``aligned_words`` and its ``similarity``.
    ``source_ids`` lists all documents whose stretches make up the passage.
    Each stretch has ``settings.min_words`` words or more, so that common lines
    in a row, each from another document, are no passage. Stretches that touch
    or overlap form one passage, whichever documents they come from.

    Each chosen seed, and each pair of neighbouring ones, is joined to the first
    document that has it and to the nearest earlier one, so a passage that many
    documents share gives each of them few links, not all pairs. Seeds travel
    packed, in buckets whose number grows with the texts.
    Words are told apart by ASCII white space and compared without regard to
    A-Z case. Null or short texts have no passages, and rows without
    ``doc_id`` are not compared; rows that repeat a ``doc_id`` count as one
    document. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    tasks = min(1 + buckets // 4, MOST_TASKS)
    seeded = texts.mapInArrow(tidy(_seed_buckets(settings, buckets)), "bucket long, rows binary")
    matches = seeded.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(tidy(_match_parts(buckets)), "part long, rows binary")
    chained = stored(matches.repartition(tasks, "part").sortWithinPartitions("part").mapInArrow(tidy(_chain_rows(settings)), CHAINS))
    blocks = texts.mapInArrow(tidy(_block_rows), "text_id long, block int, words binary")
    aligned = stored(
        _requests(chained, settings)
        .join(blocks, ["text_id", "block"])
        .repartition("doc_id", "chain")
        .sortWithinPartitions("doc_id", "chain", "side", "block", "words")
        .mapInArrow(
            tidy(_aligned_rows(settings)),
            "doc_id long, start_word int, end_word int, source_id long, source_start int, source_end int, similarity double",
        )
    )
    length = F.col("end_word") - F.col("start_word")
    stretch = F.struct("source_id", "source_start", "source_end", length.alias("aligned_words"), "similarity")
    return (
        _in_passages(aligned)
        .groupBy("doc_id", "passage_start", "passage_end")
        .agg(
            F.max_by(stretch, F.struct(length, "similarity", -F.col("source_id"), -F.col("source_start"))).alias("longest"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
        .select("doc_id", "passage_start", "passage_end", "longest.*", "source_ids")
    )


def _requests(chained: DataFrame, settings: Settings) -> DataFrame:
    """The blocks of words that each chain's alignment needs on its two sides,
    with room for a shortest passage at either end."""

    def side(number: int, text_id: str, start: str, stop: str) -> DataFrame:
        low = F.greatest(F.lit(0), F.floor((F.col(start) - settings.min_words) / BLOCK)).cast("int")
        high = F.floor((F.col(stop) + settings.min_words) / BLOCK).cast("int")
        return chained.select(
            "doc_id", "chain", "source_id", F.lit(number).alias("side"), F.col(text_id).alias("text_id"),
            F.posexplode(F.sequence(low, high)).alias("nth", "block"), "anchors",
        ).withColumn("anchors", F.when((F.col("nth") == 0) & (F.col("side") == 0), F.col("anchors"))).drop("nth")

    return side(0, "doc_id", "start", "stop").unionByName(side(1, "source_id", "source_start", "source_stop"))


def _in_passages(aligned: DataFrame) -> DataFrame:
    """``aligned`` with the passage of each stretch: the union of the stretches
    of its document that touch or overlap."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["doc_id"]):
            doc, start, stop = (table.column(c).to_numpy() for c in ("doc_id", "start_word", "end_word"))
            cuts = run_starts(doc)
            first, last = np.empty(len(doc), dtype=np.int32), np.empty(len(doc), dtype=np.int32)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                reach = np.maximum.accumulate(stop[a:b])
                begins = np.flatnonzero(np.append(True, start[a + 1 : b] > reach[:-1]))
                ends = np.append(begins[1:], b - a)
                first[a:b], last[a:b] = np.repeat(start[a:b][begins], ends - begins), np.repeat(reach[ends - 1], ends - begins)
            yield from table.append_column("passage_start", pa.array(first)).append_column("passage_end", pa.array(last)).to_batches()

    columns = ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes)
    ordered = aligned.repartition("doc_id").sortWithinPartitions("doc_id", "start_word")
    return ordered.mapInArrow(tidy(merge), f"{columns}, passage_start int, passage_end int")


def cut_words(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans``, an array of structs of first
    and last word (excluded), and without the white space behind each."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, c) for t, c in zip(texts, cuts)], dtype=object)

    return F.when(spans.isNull(), text).otherwise(cut(text, spans))


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.append(np.flatnonzero(inside & ~np.append(False, inside[:-1])), len(data))
    kept, at = [], 0
    for span in sorted((s["passage_start"], s["passage_end"]) for s in spans):
        first, last = (int(starts[min(w, len(starts) - 1)]) for w in span)
        kept.append(data[at : max(at, first)].tobytes())
        at = max(at, last)
    return b"".join([*kept, data[at:].tobytes()]).decode()


def remove_repeated_passages(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the
    first. Documents of which nothing is left go; all others stay, and so do
    those that were null or empty before. ``n_chars``, if there is such a
    column, is counted anew where text was cut."""
    found = repeated_passages(docs, settings)
    spans = stored(
        found.groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_list(F.struct("passage_start", "passage_end")).alias("cut_spans"))
    )
    joined = docs.join(broadcast_if_small(spans, spans.count()), docs["doc_id"] == spans["cut_id"], "left")
    text = cut_words(docs["text"], spans["cut_spans"])
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    mark = free_name(docs)
    rest = joined.select(*columns, spans["cut_id"].alias(mark))
    rest = rest.where(F.col(mark).isNull() | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        counted = F.when(F.col(mark).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        rest = rest.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
