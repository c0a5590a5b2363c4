"""Byte-pair encoding of SentencePiece models by vectorised merge rounds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
NEVER = np.iinfo(np.int32).max
CACHED = 200_000
CACHED_LENGTH = 32
ROWS_AT_ONCE = 128


class PieceEncoder:
    """Encodes with a SentencePiece model of the kind BPE that falls back to
    bytes, keeps white space and puts a space in front of a text.

    The symbols of many words lie in one flat array. In every round, each word
    finds the best piece that two neighbouring symbols make, and merges it
    where it occurs, from the left. Words in which no two symbols make a piece
    leave the arrays, until none are left.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        everything = range(len(library))
        letters = [i for i in everything if library.is_byte(i)]
        if len(letters) != 256 or any(map(library.is_unused, everything)) or library.normalize(" a  b ") != "__a__b_".replace("_", SPACE):
            raise ValueError("not a BPE model with byte pieces that keeps white space")
        special = {i for i in everything if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        pieces = {library.id_to_piece(i): i for i in everything if i not in special}
        self.byte_ids = np.array(letters, dtype=np.int32)
        self.spelling = [library.id_to_piece(i).replace(SPACE, " ").encode() if i not in special else b"" for i in everything]
        for byte, i in enumerate(letters):
            self.spelling[i] = bytes([byte])

        # Symbols are pieces, and letters that only longer pieces have.
        symbols = dict(pieces)
        for letter in sorted({c for p in pieces for c in p} - set(pieces)):
            symbols[letter] = len(library) + len(symbols) - len(pieces)
        self.pieces = len(library)
        self.width = 1 + max(symbols.values())
        self.of_letter = np.full(0x110000, -1, dtype=np.int32)
        for letter, symbol in symbols.items():
            if len(letter) == 1:
                self.of_letter[ord(letter)] = symbol
        made = {}
        for piece, i in pieces.items():
            for at in range(1, len(piece)):
                left, right = symbols.get(piece[:at]), symbols.get(piece[at:])
                if left is not None and right is not None:
                    made[left * self.width + right] = i
        self.pairs = np.array(sorted(made), dtype=np.int64)
        self.made = np.array([made[p] for p in self.pairs.tolist()], dtype=np.int32)
        self.touching = np.unique(np.array([symbols[a] * self.width + symbols[b] for p in pieces for a, b in zip(p, p[1:])], dtype=np.int64))

        scores = np.array([library.get_score(i) for i in everything])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        # Pieces that may grow into one that comes before them, or level with them.
        self.grows = np.zeros(len(library), dtype=bool)
        for piece, i in pieces.items():
            for at in range(1, len(piece)):
                for part in (piece[:at], piece[at:]):
                    if part in pieces and self.rank[i] <= self.rank[pieces[part]]:
                        self.grows[pieces[part]] = True
        self.words = re.compile(self._word_pattern(pieces))
        self.known: dict[str, bytes] = {}

    def _word_pattern(self, pieces: dict[str, int]) -> str:
        """A pattern that cuts texts only where no piece can lie."""
        inner = {c for p in pieces if len(p) > 1 for c in p}
        alone = "".join(c for c in "\n\r\t" if c not in inner)
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            return f"[^{alone}]+|[{alone}]+" if alone else "(?s:.+)"
        # Long runs of spaces begin with the longest piece of spaces, if runs of
        # every length do.
        longest = max(len(p) - len(p.lstrip(SPACE)) for p in pieces)
        runs = [self.encode_words([SPACE * n])[0] for n in range(1, 4 * longest)]
        whole = longest > 1 and not any(p.startswith(SPACE * 2) and p.strip(SPACE) for p in pieces)
        whole = whole and all(runs[n] == runs[longest - 1] + runs[n - longest] for n in range(longest, len(runs)))
        cut = f"{SPACE}{{{longest}}}(?={SPACE})|" if whole else ""
        rest = f"|[{alone}]+" if alone else ""
        return f"{cut}{SPACE}*[^{SPACE}{alone}]+|{SPACE}+{rest}"

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make together, or -1."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.made[at], -1)

    def _merged(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Symbols after all merges, in the place of their first letter; the
        other places hold ``NEVER``. ``first`` marks where words begin."""
        done = np.full(len(symbols), NEVER, dtype=np.int32)
        place = np.arange(len(symbols))
        made = np.append(self._piece_of(symbols[:-1], symbols[1:]), -1).astype(np.int32)
        made[np.flatnonzero(first[1:])] = -1
        while len(symbols):
            rank = np.where(made >= 0, self.rank[made], NEVER)
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, starts)
            size = np.diff(np.append(starts, len(symbols)))
            live = np.repeat(best < NEVER, size)
            done[place[~live]] = symbols[~live]
            matches = np.flatnonzero(live & (rank == np.repeat(best, size)))
            # Of matches that overlap, every other one from the left is merged.
            run = np.append(True, np.diff(matches) > 1)[: len(matches)]
            begin = np.maximum.accumulate(np.where(run, np.arange(len(matches)), 0))
            matches = matches[(np.arange(len(matches)) - begin) % 2 == 0]
            matches = matches[self._before_better(symbols, first, matches, made, np.searchsorted(starts, matches, side="right"))]

            symbols[matches] = made[matches]
            live[matches + 1] = False
            stale = np.zeros(len(symbols), dtype=bool)
            stale[matches] = True
            symbols, first, place, made, stale = (x[live] for x in (symbols, first, place, made, stale))
            stale[:-1] |= stale[1:]
            stale = np.flatnonzero(stale)
            following = np.minimum(stale + 1, len(symbols) - 1)
            inside = (following > stale) & ~first[following]
            made[stale] = np.where(inside, self._piece_of(symbols[stale], symbols[following]), -1)
        return done

    def _before_better(self, symbols, first, matches, made, word) -> np.ndarray:
        """Which matches come before any better piece that merges to their left
        bring about. It would be merged next, and may take what they need."""
        if not self.grows[made[matches]].any():
            return np.ones(len(matches), dtype=bool)
        new, last = made[matches], len(symbols) - 1
        before, after = symbols[np.maximum(matches - 1, 0)], symbols[np.minimum(matches + 2, last)]
        touching = np.flatnonzero(np.diff(matches) == 2) + 1
        before[touching] = new[touching - 1]
        better = np.zeros(len(matches), dtype=bool)
        for found, inside in (
            (self._piece_of(before, new), ~first[matches]),
            (self._piece_of(new, after), (matches + 2 <= last) & ~first[np.minimum(matches + 2, last)]),
        ):
            better |= inside & (found >= 0) & (self.rank[found] <= self.rank[new])
        earlier = np.cumsum(better) - better
        leading = np.append(True, np.diff(word) > 0)[: len(word)]
        return earlier == np.maximum.accumulate(np.where(leading, earlier, 0))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit integers. Words are what stands between
        cuts of a text, with ``SPACE`` for spaces."""
        if not words:
            return []
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.of_letter[codes]
        first = np.zeros(len(codes), dtype=bool)
        first[np.cumsum(lengths) - lengths] = True
        keys = symbols[:-1].astype(np.int64) * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.touching, keys), len(self.touching) - 1)
        first[1:] |= (self.touching[at] != keys) | (symbols[:-1] < 0) | (symbols[1:] < 0)
        symbols = self._merged(symbols, first)

        kept = np.flatnonzero(symbols != NEVER)
        symbols, codes, word = symbols[kept], codes[kept], np.repeat(np.arange(len(words)), lengths)[kept]
        spelt = (symbols < 0) | (symbols >= self.pieces)  # letters without a piece become bytes
        sizes = np.where(spelt, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        ids = np.repeat(symbols, sizes).astype(np.int32)
        if spelt.any():
            letters = codes[spelt].astype(np.uint32).tobytes().decode("utf-32-le").encode()
            ids[np.repeat(spelt, sizes)] = self.byte_ids[np.frombuffer(letters, dtype=np.uint8)]
        ends = 4 * np.cumsum(np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64))
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text. Words that were seen before are looked up."""
        cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHED:
            self.known = {}
        known = self.known
        new = list(set().union(*cut) - known.keys())
        known.update(zip(new, self.encode_words(new)))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in cut]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space put in front."""
        text = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def read_model(path: str) -> bytes:
    """A SentencePiece model file, read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


_encoders: dict[int, PieceEncoder] = {}


def _encoder(model) -> PieceEncoder:
    """The worker's encoder for a broadcast model, built once."""
    key = hash(model.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model.value)
    return _encoders[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the ids of the whole ``text`` (``token_ids``) and the text
    decoded from them (``decoded``), one row for each row of ``docs``.

    ``model`` is the content of a SentencePiece model file, see
    :class:`PieceEncoder`; pieces defined by users are not supported. Null and
    empty texts have no ids and decode to an empty text. Rows that repeat a
    ``doc_id`` or have none are encoded like any other; an empty table gives an
    empty result, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = encoder.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                texts = pa.array(map(encoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], names=["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, token_ids array<int>, decoded string")
