"""Fill-in-the-middle transformation of texts of any length.

A text is cut into units (runs of A-Z and a-z, and single other characters),
divided into prefix, middle and suffix, and put out in an order that lets a
model learn to write the middle last. The parts travel as pieces of bounded
size, sorted by document and place, so no task needs a whole text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # their order in the text
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Settings:
    """``seed`` and ``doc_id`` decide where a text is divided and which form it
    takes: ``plain_percent`` of texts stay as they are, ``spm_percent`` of the
    rest begin with the suffix. Pieces have ``piece_units`` units at most."""

    seed: int = 1
    plain_percent: int = 10
    spm_percent: int = 20
    piece_units: int = 4096


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of a text begin, given its UTF-8 bytes, and its end."""
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.append(np.flatnonzero(begins), len(data))


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def divide(doc_id: int | None, text: str | None, settings: Settings) -> tuple[int, str, tuple[int, int] | None, list[bytes]]:
    """Units, form, characters of prefix and middle (None if plain) and the
    pieces of one text in the order they are put out."""
    content = (text or "").encode()
    data = np.frombuffer(content, dtype=np.uint8)
    starts = unit_starts(data)
    units = len(starts) - 1
    drawn = hashlib.sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, plain, order = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))

    def pieces(marker: bytes, first: int, last: int) -> list[bytes]:
        cuts = [*starts[first : last : settings.piece_units].tolist(), int(starts[last])]
        found = [content[a:b] for a, b in zip(cuts, cuts[1:])] or [b""]
        return [marker + found[0], *found[1:]]

    if not content or any(m in content for m in PARTS) or plain % 100 >= 100 - settings.plain_percent:
        return units, PLAIN, None, pieces(b"", 0, units)
    first, last = sorted((one % (units + 1), two % (units + 1)))
    sizes = _characters(data[: starts[first]]), _characters(data[starts[first] : starts[last]])
    prefix, suffix, middle = pieces(PREFIX, 0, first), pieces(SUFFIX, last, units), pieces(MIDDLE, first, last)
    if order % 100 < settings.spm_percent:
        return units, SPM, sizes, suffix + prefix + middle
    return units, PSM, sizes, prefix + suffix + middle


def output_pieces(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The transformed texts in pieces, partitioned by document and sorted by
    ``place`` within it.

    Columns: ``doc_id``, ``text_key`` (tells apart texts that share a
    ``doc_id``), ``place`` from 0 on, ``piece`` (UTF-8), and on the first piece
    of a document ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.
    A marker opens the first piece of each part. Null texts count as empty;
    empty texts and texts that hold a marker stay plain and are one part. A row
    without ``doc_id`` is drawn for like any other. Other columns are ignored.
    Rows that are equal give equal pieces, side by side.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                units, form, sizes, pieces = divide(doc_id, text, settings)
                key = xxhash.xxh3_128_digest(text or "")
                rows.append((doc_id, key, 0, pieces[0], units, form, *(sizes or (None, None))))
                rows += [(doc_id, key, at, p, None, None, None, None) for at, p in enumerate(pieces[1:], 1)]
            yield _batch(rows, _types(kind, PIECES))

    kind = docs.schema["doc_id"].dataType.simpleString()
    keys = ["doc_id", "text_key"]
    rows = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECES}")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "place")


PIECES = "text_key binary, place int, piece binary, n_units long, form string, prefix_chars long, middle_chars long"
PARTED = "text_key binary, part int, place int, piece binary, n_units long, form string, prefix_chars long, middle_chars long, output_sha256 string, copies int"
DIGESTS = "n_units long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
ARROW = {"int": pa.int32(), "bigint": pa.int64(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _types(doc_id: str, columns: str) -> dict[str, pa.DataType]:
    return {name: ARROW[kind] for name, kind in (c.split() for c in f"doc_id {doc_id}, {columns}".split(", "))}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    """How many times each row of sorted pieces stands there, and the row. The
    first three columns name it."""
    last, times = None, 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if last is not None and row[:3] == last[:3]:
                times += 1
                continue
            if last is not None:
                yield times, last
            last, times = row, 1
    if last is not None:
        yield times, last


def joined_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole transformed ``text`` of each document
    in :func:`output_pieces`, one row for each of its rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        copies = 0

        def whole() -> pa.RecordBatch:
            return _batch([(held[0][0], held[0][5], b"".join(r[3] for r in held).decode())] * copies, _types(kind, "form string, text string"))

        for times, row in _rows(batches):
            if row[2] == 0:
                if held:
                    yield whole()
                held, copies = [], times
            held.append(row)
        if held:
            yield whole()

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(join, f"doc_id {kind}, form string, text string")


def round_trip(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every transformed text and of the text restored from it.

    Reads :func:`output_pieces` in their order and digests them one by one.
    Each piece then gets its place in the original text from the form and the
    markers alone, and a second sort within the same partitions, without
    another shuffle, brings the pieces back in order to be digested again.
    One row for each document row.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def part_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, head, part, digest = [], 0, None, 0, hashlib.sha256()
        types = _types(kind, PARTED)

        def close() -> None:
            out.append((*head[1][:2], -1, 0, b"", *head[1][4:], digest.hexdigest(), head[0]))

        for times, row in _rows(batches):
            doc_id, key, place, piece = row[:4]
            if place == 0:
                if head:
                    close()
                head, part, digest = (times, row), 0, hashlib.sha256()
            digest.update(piece)
            if head[1][5] != PLAIN and piece[:3] in PARTS:
                part, piece = PARTS[piece[:3]], piece[3:]
            out.append((doc_id, key, part, place, piece, None, None, None, None, None, None))
            size += len(piece)
            if size > 1 << 22 or len(out) > 5000:
                yield _batch(out, types)
                out, size = [], 0
        if head:
            close()
            yield _batch(out, types)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, digest, out = None, hashlib.sha256(), []
        types = _types(kind, DIGESTS)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2] < 0:
                    if head:
                        out += [(head[0], *head[5:10], digest.hexdigest())] * head[10]
                    head, digest = row, hashlib.sha256()
                digest.update(row[4])
            yield _batch(out, types)
            out = []
        if head:
            yield _batch([(head[0], *head[5:10], digest.hexdigest())] * head[10], types)

    return (
        pieces.mapInArrow(part_pieces, f"doc_id {kind}, {PARTED}")
        .sortWithinPartitions("doc_id", "text_key", "part", "place")
        .mapInArrow(restore, f"doc_id {kind}, {DIGESTS}")
    )
