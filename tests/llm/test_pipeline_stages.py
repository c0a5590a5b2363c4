"""Stages that keep, cut or repeat documents, and all of them in a row.

All texts are made up for these tests.
"""

from collections import Counter

import pytest

import corpus_pipeline
from churnkit.llm import language, mixing, passages, simhash
from tests.llm.test_documents import words

CLASHING = ("mixed_copies", "mixed_id", "mixed_copy", "_row_hash", "kept_id", "_kept_hash", "cut_id", "_cut_id", "cut_spans", "score", "size", "copies")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` int" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    shared = words(1, 70)
    rows = [(i, " ".join(words(20 + i, 40 + i)), "xx" if i % 2 else None, f"s{i % 3}") for i in range(30)]
    rows += [(30 + i, " ".join([*words(60 + i, 40), *shared, *words(70 + i, 40)]), "xx", "s0") for i in range(2)]
    rows += [(40, rows[15][1], "xx", "s1"), (41, None, "xx", None), (42, "12 34", None, "s1"), (43, "", None, "s2"), rows[5], (None, " ".join(words(99, 30)), "xx", "s1")]
    return spark.createDataFrame([(*r, *range(len(CLASHING))) for r in rows], SCHEMA).repartition(3).cache()


STAGES = {
    "languages": lambda docs: language.keep_identified(docs, docs),
    "near duplicates": simhash.keep_one_of_each,
    "passages": passages.remove_repeated_passages,
    "mixing": mixing.repeat_documents,
}


@pytest.mark.parametrize("name", STAGES)
def test_columns_and_their_values_stay(docs, name):
    kept = STAGES[name](docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(tuple(r)[4:] == tuple(range(len(CLASHING))) for r in rows)
    assert STAGES[name](docs.limit(0)).count() == 0


def test_each_stage_keeps_what_it_should(docs):
    everyone = Counter(r["doc_id"] for r in docs.collect())
    kept = {name: Counter(r["doc_id"] for r in stage(docs).collect()) for name, stage in STAGES.items()}
    assert everyone - kept["languages"] == Counter([41, 42, 43])
    # 40 repeats text 15; 43 is as wordless as 41; row 5 stands there twice.
    assert everyone - kept["near duplicates"] == Counter([40, 43, 5])
    assert everyone - kept["passages"] == Counter([40])  # all of it stands in document 15
    cut = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs).collect()}
    assert len(cut[30].split()) == 150 and len(cut[31].split()) == 80
    assert kept["mixing"][41] == kept["mixing"][43] == 1 and sum(kept["mixing"].values()) > sum(everyone.values())


def test_all_stages_in_a_row(spark, sf001, tmp_path):
    done = corpus_pipeline.run(spark, sf001)
    ids = {r["doc_id"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    rows = done.collect()
    assert len(ids) / 2 < len({r["doc_id"] for r in rows}) < len(ids) and all(r["token_ids"] for r in rows)
    spark.read.parquet(f"{sf001}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
