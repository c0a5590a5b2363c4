"""Infilling and SentencePiece encoding against plain readings of small tables.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from churnkit.llm import infilling, pieces, queries

SCHEMA = "doc_id long, text string, place int, piece string, form int, copies int, part int"
ALPHABETS = ("ab eiou", "aA \n▁", "the ing 12", "漢字 かな  x", "é\x00\t\r\n ", "🙂 ab𝒳", "aeinrst", "<P> ", "​　 a")


def texts() -> list[str | None]:
    draw = random.Random(7)
    drawn = ["".join(draw.choice(a) for _ in range(draw.randint(0, 70))) for a in ALPHABETS * 12]
    spaces = [" " * n + "t" * (n % 3) for n in range(0, 70, 3)]
    long = ["".join(draw.choice("etaoinshrdlu") for _ in range(20_000)), " " * 50_000 + "end", "one two, " * 9000]
    return [None, "", " ", "▁", "a<M>b", *drawn, *spaces, *long]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", 2, 3, 4) for i, t in enumerate(texts())]
    odd = [rows[20], rows[20], rows[-1], (21, "another text with the same id", *rows[0][2:]), (None, "no id", *[None] * 5)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3).cache()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """Form, sizes and output, read off the definition letter by letter."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    n, hexed = len(units), sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(hexed[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_units", [1, 7, 4096])
def test_texts_are_rearranged_and_restored(docs, piece_units):
    if piece_units < 4096:
        docs = docs.where("length(text) < 1000 or text is null")
    found = infilling.output_pieces(docs, infilling.Settings(piece_units=piece_units))
    expected = []
    for r in docs.collect():
        *facts, output = rearranged(r["doc_id"], r["text"] or "")
        expected.append((r["doc_id"], *facts, output, sha(output), sha(r["text"] or "")))
    got = [tuple(r) for r in infilling.round_trip(found).collect()]
    assert sorted(got, key=repr) == sorted([(*e[:5], *e[6:]) for e in expected], key=repr)
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    joined = [tuple(r) for r in infilling.joined_texts(found).collect()]
    assert sorted(joined, key=repr) == sorted([(e[0], e[2], e[5]) for e in expected], key=repr)
    assert infilling.round_trip(infilling.output_pieces(docs.limit(0))).count() == 0


def test_piece_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    coded = pieces.encode_documents(docs, pieces.read_model(path))
    expected = [(r["doc_id"], ids := library.encode(r["text"] or ""), library.decode(ids)) for r in docs.collect()]
    assert sorted(map(tuple, coded.collect()), key=repr) == sorted(expected, key=repr)
    assert pieces.encode_documents(docs.limit(0), pieces.read_model(path)).count() == 0


def test_words_kept_from_earlier_texts_change_nothing(monkeypatch):
    """The store of known words is emptied when full, also between texts."""
    monkeypatch.setattr(pieces, "CACHED", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    library, encoder = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.read_model(path))
    for text in ["one two three four", "two five", "one " + "x" * 40, "x" * 40, "one two"]:
        assert encoder.encode([text, None])[0].tolist() == library.encode(text)
