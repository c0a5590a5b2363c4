"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import tidy

UNDETERMINED = "und"
SPACE = ord(" ")
# N-grams whose vectors are gathered at once; they stay in the processor's cache.
BLOCK = 256


@dataclass(frozen=True)
class Profile:
    """``dimensions`` of the vectors, letters in an n-gram, and the expected
    number of labelled documents to learn from."""

    dimensions: int = 1024
    letters: int = 3
    training_documents: int = 20_000
    seed: int = 7


class Encoder:
    """Turns texts into bundled n-gram vectors.

    Every letter has a fixed random vector of +1 and -1. An n-gram binds
    (multiplies) its letters' vectors, each rotated by its place in the
    n-gram; a text bundles (adds) the vectors of its n-grams. Letters are in
    lower case, and whatever lies between words counts as one space.
    """

    def __init__(self, profile: Profile):
        self.profile = profile
        self.symbols: dict[int, np.ndarray] = {}
        self.slots: dict[int, int] = {}
        self.table = np.empty((4096, profile.dimensions), dtype=np.int8)
        self.taken = np.empty((BLOCK, profile.dimensions), dtype=np.int8)
        self.block = np.empty((BLOCK, profile.dimensions), dtype=np.float32)

    def _symbol(self, code: int) -> np.ndarray:
        if code not in self.symbols:
            draw = np.random.default_rng((self.profile.seed, code))
            self.symbols[code] = draw.integers(0, 2, self.profile.dimensions, dtype=np.int8) * 2 - 1
        return self.symbols[code]

    def _add(self, gram: int) -> None:
        if len(self.slots) == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        bound = np.ones(self.profile.dimensions, dtype=np.int8)
        for place in range(self.profile.letters):
            bound *= np.roll(self._symbol(gram >> (21 * place) & 0x1FFFFF), place)
        self.table[len(self.slots)] = bound
        self.slots[gram] = len(self.slots)

    def _vectors(self, grams: list[int]) -> np.ndarray:
        """Vectors of up to ``BLOCK`` n-grams, packed with 21 bits a letter."""
        try:
            places = list(map(self.slots.__getitem__, grams))
        except KeyError:
            if len(self.slots) > 1 << 16:
                self.slots.clear()
            for gram in grams:
                if gram not in self.slots:
                    self._add(gram)
            places = [self.slots[g] for g in grams]
        np.take(self.table, places, axis=0, out=self.taken[: len(places)], mode="clip")
        np.copyto(self.block[: len(places)], self.taken[: len(places)])
        return self.block[: len(places)]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The unit vector of a text; None if it has no letter."""
        letters = _letters(text) if text else None
        if letters is None:
            return None
        n = self.profile.letters
        packed = np.zeros(len(letters) - n + 1, dtype=np.int64)
        for place in range(n):
            packed |= letters[place : place + len(packed)] << (21 * place)
        grams, counts = np.unique(packed, return_counts=True)
        grams, counts = grams.tolist(), counts.astype(np.float32)
        total = np.zeros(self.profile.dimensions, dtype=np.float32)
        for at in range(0, len(grams), BLOCK):
            total += counts[at : at + BLOCK] @ self._vectors(grams[at : at + BLOCK])
        size = np.linalg.norm(total)
        return total / size if size else total


def _letters(text: str) -> np.ndarray | None:
    """Code points of the lower-case letters, with one space between words and
    at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    kinds, which = _distinct(codes)
    is_letter = np.array([chr(c).isalpha() for c in kinds.tolist()], dtype=bool)[which]
    if not is_letter.any():
        return None
    codes = np.concatenate([[SPACE], np.where(is_letter, codes, SPACE), [SPACE]])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    return codes[keep]


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct code points and each one's place among them, without a sort."""
    seen = np.zeros(int(codes.max()) + 1 if len(codes) else 1, dtype=bool)
    seen[codes] = True
    kinds = np.flatnonzero(seen)
    place = np.zeros(len(seen), dtype=np.int64)
    place[kinds] = np.arange(len(kinds))
    return kinds, place[codes]


def learn(labelled: DataFrame, profile: Profile = Profile()) -> dict[str, np.ndarray]:
    """Unit prototype vector of every language in ``labelled`` (``text``,
    ``lang``): the sum of its documents' unit vectors.

    Learns from about ``profile.training_documents`` rows, chosen by a hash of
    the text, or from all if there are fewer. Rows without text or language
    teach nothing. Tasks add up their own documents; the parts are summed by
    Spark, and one vector for each language comes back.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = profile.training_documents / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(share * 1_000_003))

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(profile), {}
        for part in parts:
            for text, lang in zip(part.column(0), part.column(1).to_pylist()):
                vector = encoder.bundle(text.as_py())
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        totals = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), totals], names=["lang", "total"])

    totals = (
        known.mapInArrow(tidy(add_up), "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("total"))
        .select("lang", "total.value")
        .orderBy("lang")
        .collect()
    )
    vectors = {r["lang"]: np.array(r["value"]) for r in totals}
    return {lang: v / (np.linalg.norm(v) or 1.0) for lang, v in vectors.items()}


def language(text: Column, prototypes: dict[str, np.ndarray], profile: Profile = Profile()) -> Column:
    """Struct of ``lang``, the prototype with the largest cosine to the text
    (ties: first in order), and ``score``, that cosine cut to 0..1.

    A text that is null or has no letter gives ``und`` with score 0, and so
    does every text when there are no prototypes.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), profile.dimensions)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(profile)
        for texts in batches:
            langs, scores = [], []
            for text in texts:
                vector = encoder.bundle(text.as_py()) if names else None
                cosines = matrix @ vector if vector is not None else None
                best = None if cosines is None else int(cosines.argmax())
                langs.append(UNDETERMINED if best is None else names[best])
                scores.append(0.0 if best is None else min(1.0, max(0.0, float(cosines[best]))))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])
        pa.default_memory_pool().release_unused()  # the worker lives on

    return identify(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, learned from
    ``labelled``. Only the text decides: see :func:`language`."""
    found = language(F.col("text"), learn(labelled, profile), profile)
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, labelled: DataFrame, profile: Profile = Profile(), min_score: float = 0.1) -> DataFrame:
    """``docs`` without those whose language cannot be told: no text, no
    letter, or a cosine below ``min_score`` to every known language. With
    nothing to learn from, documents that have a letter stay."""
    prototypes = learn(labelled, profile)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language(docs["text"], prototypes, profile)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
