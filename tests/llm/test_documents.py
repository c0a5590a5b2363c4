"""Corpus operators on documents, against plain readings of small tables.

All texts are made up for these tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from churnkit.llm import bpe, fixity, language, mixing, order_minhash, packed, passages, queries, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component string, size string, place int, copies int"
VOWELS, CONSONANTS = "aeiou", "bdfgklmnprstvz"


def words(seed: int, n: int, letters: str = CONSONANTS) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) + draw.choice(VOWELS) for _ in range(draw.randint(1, 4))) for _ in range(n)]


PASSAGE = words(1, 80)


def documents() -> list[tuple]:
    """Plain texts, exact and near copies, a shared passage, and odd rows:
    null, empty, wordless, one very long, a repeated row, a null source. The
    last four columns have names that operators use inside."""
    texts = {i: " ".join(words(100 + i, 60 + 9 * i)) for i in range(12)}
    texts[12] = texts[3]
    texts[13] = texts[11] + " end"
    texts[14] = " ".join([*words(50, 40), *PASSAGE, *words(51, 30)])
    changed = [*PASSAGE[:40], "changed", *PASSAGE[41:]]
    texts[15] = " ".join([*words(52, 25), *changed, *words(53, 45)])
    texts |= {16: None, 17: "", 18: " \n\t ", 19: "Ünï €𝄞 <|endoftext|> It's 12!\x1f", 20: " ".join(words(60, 30_000))}
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), "c", "s", 1, 9) for i, t in texts.items()]
    return [*rows, rows[5], (21, "lonely words", None, None, 12, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def definition():
    return queries.tokenizer_definition()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_simhash_groups_match_all_pairs(docs):
    def plain(text):
        found = (text or "").encode().lower().split()
        grams = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {r[0]: plain(r[1]) for r in documents()}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = roots(marks, links)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(documents())
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{m:016x}", expected[i]) for i, m in marks.items()}
    assert expected[12] == 3 and expected[13] == 11 and expected[17] == 16


def test_different_texts_under_one_id_both_stay(spark):
    one, other = " ".join(words(270, 60)), " ".join(words(271, 60))
    rows = [(5, one, "a"), (5, other, "a"), (5, one, "b"), (6, other, "a"), (None, one, "a")]
    kept = [
        sorted(map(tuple, simhash.keep_one_of_each(spark.createDataFrame(x, "doc_id long, text string, source string")).collect()), key=repr)
        for x in (rows, rows[::-1])
    ]
    assert kept[0] == kept[1] and sorted((r[:2] for r in kept[0]), key=repr) == sorted([(5, one), (5, other), (None, one)], key=repr)


def test_near_fingerprints_connect_as_all_pairs_do(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    every = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert {tuple(sorted(x)) for x in links} <= set(every)
    assert roots(signed, links) == roots(signed, every)


def test_mix_comes_near_its_targets(docs):
    got = mixing.mix_documents(docs).collect()
    assert len(got) == len(documents()) and all(0 <= r["copies"] <= 2 for r in got)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
    budget, left, expected = 1.5 * sum(sizes.values()), dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5])), {}
    while True:  # share by weight, fix what is above its limit, share again
        each = budget / sum(left.values())
        over = [s for s, w in left.items() if each * w > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            expected[s] = 2.0 * sizes[s]
            budget -= expected[s]
            del left[s]
    expected |= {s: each * w for s, w in left.items()}
    for s, target in expected.items():
        assert targets[s] == pytest.approx(target)
        assert abs(taken[s] - target) <= max(r["size"] for r in got if r["source"] == s) / 2 + 1
    assert sorted(map(tuple, mixing.mix_documents(docs).collect()), key=repr) == sorted(map(tuple, got), key=repr)


def test_shared_passages_are_found_and_cut(docs):
    found = {(r["doc_id"], r["source_id"]): r for r in passages.repeated_passages(docs).collect()}
    assert {(12, 3), (13, 11), (15, 14)} == set(found)
    row = found[15, 14]
    assert (row["passage_start"], row["passage_end"], row["source_start"]) == (25, 105, 40)
    assert row["similarity"] == pytest.approx(79 / 80)
    kept = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert set(kept) == {r[0] for r in documents()} - {12}
    assert kept[15]["text"] == " ".join([*words(52, 25), *words(53, 45)]) and kept[15]["n_chars"] == len(kept[15]["text"])
    assert all(kept[i]["text"] == t for i, t, *_ in documents() if i not in (12, 13, 15))


def test_passages_around_other_words_are_found_one_by_one(spark):
    head, foot = words(201, 60), words(202, 60)
    rows = []
    for n, between in enumerate((40, 100, 200)):
        # Each pair of documents has its own words, so that it shares nothing with the others.
        ends = [[f"{w}{n}" for w in part] for part in (head, foot)]
        rows += [(2 * n + i, " ".join([*ends[0], *words(210 + 2 * n + i, between), *ends[1]])) for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {(2 * n + 1, at, at + 60, 2 * n) for n, between in enumerate((40, 100, 200)) for at in (0, 60 + between)}
    assert {(r["doc_id"], r["passage_start"], r["passage_end"], r["source_id"]) for r in found} == expected


def test_documents_that_share_a_passage_meet_though_others_have_its_parts(spark):
    shared = words(230, 60)
    rows = [(i, " ".join(shared[i : i + 5])) for i in range(56)]
    rows += [(i, " ".join([*words(i, 30), *shared, *words(i + 1, 30)])) for i in (200, 300)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:5] for r in found] == [(300, 30, 90, 200, 30)]


def test_lines_of_several_documents_in_a_row_are_no_passage(spark):
    lines = [words(240 + i, 20) for i in range(3)]
    rows = [(i, " ".join([*words(250 + i, 30), *line, *words(260 + i, 30)])) for i, line in enumerate(lines)]
    rows.append((3, " ".join(sum(lines, []))))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert passages.repeated_passages(table).count() == 0
    assert sorted(map(tuple, passages.remove_repeated_passages(table).collect())) == rows


def test_changed_passages_are_found_as_by_comparing_all_words(spark):
    draw = np.random.default_rng(7)
    rows, similar = [], {}
    for n in range(200):
        # Made up: 60 shared words, of which 5, 10, 15 or 20 percent differ.
        share = (5, 10, 15, 20)[n % 4]
        one, other = ([f"{side}{n}x{i}" for i in range(120)] for side in "ab")
        other[30:90] = one[30:90]
        for i in draw.permutation(60)[: 60 * share // 100]:
            other[30 + i] = f"c{n}x{i}"
        rows += [(2 * n, " ".join(one)), (2 * n + 1, " ".join(other))]
        if max(sum(a == b for a, b in zip(one[i : i + 50], other[i : i + 50])) for i in range(71)) >= 40:
            similar.setdefault(share, set()).add(2 * n + 1)
    found = {r["doc_id"] for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    recall = {share: len(ids & found) / len(ids) for share, ids in similar.items()}
    assert min(recall.values()) >= 0.97, recall


def test_chain_keeps_order_on_both_sides():
    x = np.array([0, 10, 20, 30, 31])
    y = np.array([100, 110, 5, 130, 131])
    assert sorted(passages.chains(x, y, passages.Settings())) == [[0, 1, 3, 4], [2]]


def test_fingerprints_compare_with_edited_and_next_texts(docs):
    rows = sorted(((i, t or "") for i, t, *_ in documents()), key=lambda r: (r[0], r[1]))
    got = sorted(order_minhash.fingerprint_documents(docs).collect(), key=lambda r: r["doc_id"])
    assert len(got) == len(rows)
    by_text = defaultdict(set)
    for n, ((doc_id, text), row) in enumerate(zip(rows, got)):
        following = rows[(n + 1) % len(rows)][1]
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert (row["doc_id"], row["n_chars"]) == (doc_id, len(text))
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_next"] == order_minhash.likeness(*map(order_minhash.order_minhash, (text, following)))
        by_text[text].add(row["fingerprint"])
    assert all(len(marks) == 1 for marks in by_text.values())
    assert np.mean([r["near_edited"] for r in got[:12]]) > 0.2 > max(r["near_next"] for r in got[:5])


def test_languages_of_held_out_texts(spark):
    letters = {"north": "bdfgkl", "south": "mnprst"}
    rows = [(" ".join(words(n, 30, letters[k])), k) for k in letters for n in range(40)]
    taught = spark.createDataFrame([*rows, (None, "north"), ("text", None)], "text string, lang string")
    asked = [(n, " ".join(words(900 + n, 12, letters[k])), k) for n, k in enumerate(["north", "south"] * 10)]
    odd = [(50, None, None), (51, "12 !?", None)]
    got = language.identify_languages(spark.createDataFrame(asked + odd, "doc_id int, text string, lang string"), taught).collect()
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert found == {n: k for n, _, k in asked} | {50: "und", 51: "und"}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_shards_are_as_small_as_ordered_groups_allow(docs):
    got = sharding.shard_documents(docs, shards=4).collect()
    texts = {i: t for i, t, *_ in documents()}
    assert len(got) == len(documents())
    where, bytes_of, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        where[texts[r["doc_id"]] or ""].add(r["shard"])
        bytes_of[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_smallest_capacity_matches_trying_all(spark, seed):
    draw = random.Random(seed)
    sizes = [draw.randint(1, 300) for _ in range(60)]
    ends = np.cumsum(sizes).tolist()

    def shards_needed(capacity):
        used, room = 1, capacity
        for s in sizes:
            used, room = (used, room - s) if s <= room else (used + 1, capacity - s)
        return used

    best = next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(c) <= 5)
    cuts = [0, *sharding.smallest_capacity(spark.createDataFrame(list(zip(ends, sizes)), "end long, size long"), 5), ends[-1]]
    assert max(b - a for a, b in zip(cuts, cuts[1:])) == best


def test_ids_and_texts_equal_the_tokenizer_library(docs, definition):
    library = Tokenizer.from_str(definition)
    texts = {i: t or "" for i, t, *_ in documents()}
    got = bpe.encode_documents(docs, definition).collect()
    assert len(got) == len(documents())
    for row in got:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_short_text_is_encoded_as_by_the_library(definition):
    library, encoder, draw = Tokenizer.from_str(definition), bpe.WordEncoder(definition), random.Random(9)
    letters = "aabbeeinrsstt' ’é1Σİ́‍中か\U0001f600<|endoftext|>"
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(1, 20)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_empty_tables_give_empty_results(spark, definition):
    none = spark.createDataFrame([], SCHEMA)
    results = [
        simhash.near_duplicates(none), mixing.mix_documents(none), passages.repeated_passages(none),
        order_minhash.fingerprint_documents(none), language.identify_languages(none, none),
        sharding.shard_documents(none), bpe.encode_documents(none, definition),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_audit_finds_damage_to_archives(spark):
    pages = [(i, f"http://example.org/{i}", " ".join(words(i, 50))) for i in range(60)] + [(60, None, None), (1, "http://example.org/1", "again")]
    tree = fixity.Tree(leaf_bytes=1024, fanout=4, file_bytes=8192)
    index = fixity.archive_index(spark.createDataFrame(pages, "page_id long, url string, html string"), tree).cache()
    rows = sorted(index.collect(), key=lambda r: (r["file"], r["offset"]))
    assert len(rows) == len(pages) and len({r["file"] for r in rows}) > 2
    assert fixity.audit(index, index, tree).count() == 0
    # Deliberately damaged copy: one record altered, one missing, one added.
    copy = [r.asDict() for r in rows]
    copy[7]["record_sha256"] = "0" * 64
    gone = copy.pop(20)
    copy.append({"file": 99, "offset": 0, "length": 5, "page_id": 99, "record_sha256": "1" * 64})
    found = fixity.audit(index, spark.createDataFrame(copy, index.schema), tree).collect()
    expected = {(rows[7]["file"], rows[7]["offset"], "altered"), (gone["file"], gone["offset"], "missing"), (99, 0, "extra")}
    assert {(r["file"], r["offset"], r["fault"]) for r in found} == expected


def test_audit_of_damaged_pages_names_only_their_records(spark):
    pages = [(i, f"http://example.org/{i}", " ".join(words(i, 50))) for i in range(60)] + [(None, None, None), (1, "http://example.org/1", "again")]
    tree = fixity.Tree(leaf_bytes=1024, fanout=4, file_bytes=8192)
    schema = "page_id long, url string, html string"
    index = fixity.archive_index(spark.createDataFrame(pages, schema), tree).cache()
    assert fixity.audit(index, fixity.replica_index(spark.createDataFrame(pages[::-1], schema), index, tree), tree).count() == 0
    # Deliberately damaged copy: page 5 missing, 20 longer, one of two rows of page 1 missing, page 99 added.
    copy = [(i, url, html + " more" if i == 20 else html) for i, url, html in pages if i != 5 and html != "again"]
    copy.append((99, "http://example.org/99", "new"))
    replica = fixity.replica_index(spark.createDataFrame(copy, schema), index, tree)
    names = {r["record_sha256"]: r["page_id"] for r in index.collect()}
    found = [(r["fault"], names.get(r["record_sha256"])) for r in fixity.audit(index, replica, tree).collect()]
    assert sorted(found, key=repr) == [("altered", 20), ("extra", None), ("missing", 1), ("missing", 5)]


def test_neighbouring_words_end_a_lone_match_where_its_alignment_does():
    rng = np.random.default_rng(5)
    ended = 0
    for _ in range(400):
        one, other = (rng.integers(1, 4, rng.integers(5, 16)).astype(np.uint64) for _ in range(2))
        i, j = int(rng.integers(0, len(one) - 4)), int(rng.integers(0, len(other) - 4))
        other[j : j + 5] = one[i : i + 5]
        sides = [passages._neighbours(words, np.array([at]), 5) for words, at in ((one, i), (other, j))]
        if passages._surely_ends(sides[0] ^ sides[1])[0]:
            ended += 1
            start, stop, other_start, other_stop, _ = passages.align(one, other, np.array([[i], [j]]), 5)
            assert i - start < passages.NEAR and stop - i - 5 < passages.NEAR
            assert j - other_start < passages.NEAR and other_stop - j - 5 < passages.NEAR
    assert ended > 50


def own_words(mark: str) -> list[str]:
    """Words that no other document has."""
    return [f"{mark}n{i}" for i in range(30)]


def test_overlapping_parts_in_earlier_documents_hide_no_passage(spark):
    """Made up: each passage of 60 words stands in two documents, and two
    earlier ones hold its first and its last 35 words."""
    rows, expected = [], set()
    for n in range(20):
        shared = words(300 + n, 60)
        parts = [shared[:35], shared[25:], shared, shared]
        rows += [(100 * k + n, " ".join([*own_words(f"a{n}b{k}"), *part, *own_words(f"c{n}d{k}")])) for k, part in enumerate(parts)]
        expected.add((300 + n, 30, 90, 200 + n))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {tuple(r)[:4] for r in found} == expected


def test_crowded_seeds_keep_their_passages(spark):
    """Made up: a passage in very many documents, some of them repeated."""
    shared = words(77, 60)
    rows = [(i, " ".join([*own_words(f"a{i}"), *shared, *own_words(f"b{i}")])) for i in range(150)]
    table = spark.createDataFrame([*rows, *rows[:5], (None, rows[0][1])], "doc_id long, text string").repartition(3)
    found = passages.repeated_passages(table).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(i, 30, 90) for i in range(1, 150)]


def test_packed_columns_come_back():
    draw = np.random.default_rng(1)
    columns = [np.sort(draw.integers(0, 2**48, 50)).astype(np.uint64), draw.integers(-9, 2**60, 50), draw.integers(0, 99, 50).astype(np.int32)]
    kinds = tuple(c.dtype.type for c in columns)
    for part in (columns, [c[:0] for c in columns], [c[:1] for c in columns]):
        assert all((a == b).all() and a.dtype == b.dtype for a, b in zip(packed.unpack(packed.pack(part), kinds), part))
