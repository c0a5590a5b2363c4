"""Byte-pair encoding by dynamic programming over prefixes."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnkit.llm.shared import tidy

# Stands for the end-of-word suffix while a word is matched.
END = "\n"
CACHED = 150_000
ROWS_AT_ONCE = 128
# Texts outside these long-settled ranges are split by the tokenizers library,
# whose tables of letters are of another Unicode version than Python's.
UNSETTLED = re.compile("[^\x00-\x1b\x20-\u052f\u1e00-\u1eff\u2010-\u2027\u2030-\u205e\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")


class Memo(dict):
    """Results of ``make`` by argument. When full, it keeps what was asked for
    since it was last full."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make, self.older = make, {}

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level
    vocabularies: the byte itself where Latin-1 prints it, else a letter from
    256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes with a tokenizer file that normalises to lower case, splits by
    a pattern, and merges byte pairs within words that end in a suffix.

    The last token of a prefix's encoding is unique, and the tokens before it
    encode the rest of the prefix. So for every prefix of a word, the tokens
    that end there are tried from the longest: the one that may stand behind
    the last token of the prefix it leaves is stored, and the stored tokens,
    followed back from the end of the word, are its ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("not a lower-casing, word-splitting BPE tokenizer")
        suffix = model["end_of_word_suffix"]
        spell = lambda token: token.removesuffix(suffix) + END if token.endswith(suffix) else token
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = dict(enumerate(byte_letters()))
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.tokens = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, names)) + ")" if names else "(?!)")
        vocabulary = {spell(t): i for t, i in model["vocab"].items()}
        self.length = [0] * (1 + max(self.tokens))
        for t, i in vocabulary.items():
            self.length[i] = len(t)
        # Of each merge, by the token it makes: its place in the order, and its two parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for place, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocabulary[spell(left)], vocabulary[spell(right)]
            self.rank[a, b] = place
            self.made.setdefault(vocabulary[spell(left) + spell(right)], (place, a, b))
        self.finder = ahocorasick.Automaton()
        whole: dict[int, bool] = {}
        for token, i in sorted(vocabulary.items(), key=lambda x: len(x[0])):
            place, a, b = self.made.get(i, (0, None, None))
            whole[i] = len(token.removesuffix(END)) == 1 if a is None else whole[a] and whole[b] and self._apart(a, b, place)
            if whole[i]:  # else the token's own text is encoded otherwise
                self.finder.add_word(token, i)
        self.finder.make_automaton()
        self.fits = Memo(lambda pair: self._apart(pair >> 32, pair & 0xFFFFFFFF, float("inf")))
        self.chunks = Memo(self._chunk)

    def _apart(self, left: int, right: int, before: float) -> bool:
        """True if no merge that comes before place ``before`` joins the end
        of ``left`` to the start of ``right``.

        Undoes the two tokens' merges from the last to the first. At every
        step, the tokens that face each other stood there until the merge just
        undone, so a merge of those two with an earlier place would have
        happened first. Equal merges run from left to right.
        """
        rank, made, symbol = self.rank, self.made, (-1, 0, 0)
        while True:
            if rank.get((left, right), before) < before:
                return False
            a, b = made.get(left, symbol), made.get(right, symbol)
            if a[0] > b[0]:
                before, left = a[0], a[2]
            elif b[0] >= 0:
                before, right = b[0] + 1, b[1]
            else:
                return True

    def word(self, letters: str) -> bytes:
        """Ids of one word, given as byte letters, as 32-bit integers."""
        text = letters + END
        last = [-1] * (len(text) + 1)
        fits, length = self.fits, self.length
        for end, token in self.finder.iter(text):
            if last[end + 1] < 0:  # longer tokens come first
                start = end + 1 - length[token]
                if not start or (last[start] >= 0 and fits[last[start] << 32 | token]):
                    last[end + 1] = token
        ids, end = array("i"), len(text)
        while end:
            ids.append(last[end])
            end -= length[last[end]]
        ids.reverse()
        return ids.tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters without white space."""
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()  # letter by letter: no final sigma
        words = self.pattern.findall(text)
        if len(words) > 1:
            return b"".join([self.chunks[w] for w in words])
        return self.word(text.encode().decode("latin-1").translate(self.letters)) if words else b""

    def _plain(self, text: str) -> bytes:
        if UNSETTLED.search(text):
            return b"".join([self.word(w) for w, _ in self.split(self.normalize(text))])
        return b"".join(map(self.chunks.__getitem__, text.split()))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; special tokens' names in it become their ids."""
        parts = self.specials.split(text or "")
        ids = [self._plain(p) if k % 2 == 0 else array("i", [self.special[p]]).tobytes() for k, p in enumerate(parts)]
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The tokens' names with one space between them, which is how files
        without a decoder are decoded."""
        return " ".join(map(self.tokens.__getitem__, ids))


def read_definition(path: str) -> str:
    """Text of a tokenizer file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition) -> WordEncoder:
    """The worker's encoder for a broadcast tokenizer file, built once."""
    text = definition.value
    key = hash(text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(text)
    return _encoders[key]


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, the ids of the whole ``text`` (``token_ids``) and the text
    decoded from them (``decoded``), one row for each row of ``docs``.

    ``definition`` is the text of a tokenizer file. Null and empty texts have
    no ids and decode to an empty text. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                texts = pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], names=["doc_id", "token_ids", "decoded"])
        # The worker lives on, and what follows needs its memory.
        encoder.chunks.forget()
        encoder.fits.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tidy(code), f"doc_id {kind}, token_ids array<int>, decoded string")
