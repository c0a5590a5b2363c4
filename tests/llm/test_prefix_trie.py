"""The prefix trie against a plain one of nested turns.

All conversations are made up for these tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from churnkit.llm.prefix_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key_a string, total int, block int, row int"


@pytest.fixture(scope="module", autouse=True)
def small_blocks(spark):
    """Keeps small tables in several blocks, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def plain_trie(sequences: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return max(1, sum(f[0] for f in found)), saved + sum(f[1] for f in found)

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if sequences[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def conversations() -> dict[int, list]:
    draw = random.Random(5)
    made = {}
    for c in range(150):
        turns = [("user" if d % 2 == 0 else "assistant", draw.choice(["yes", "nö", "", "go on"])) for d in range(draw.randint(1, 6))]
        made[c * 7 % 1009] = turns
    made |= {2000 + i: made[7][:] for i in range(40)}  # many copies
    made[3000] = [("user", str(i)) for i in range(400)]  # much longer than the others
    made[3001] = made[3000][:250] + [("user", "other")]
    return made


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, t if t else None, r, x) for c, turns in conversations().items() for t, (r, x) in enumerate(turns)]
    rows = [(c, t, r, x or None, 1, "k", 2, 3, 4) for c, t, r, x in rows]
    return spark.createDataFrame([*rows, (None, 1, "user", "no id", *[None] * 5)], SCHEMA).repartition(5).cache()


def test_nodes_equal_a_plain_trie(spark, turns):
    named = spark.createDataFrame([(c,) for c in (7, 5000, 5001, None, 5000)], "conv_id long")
    made = {c: tuple(t) for c, t in conversations().items()}
    got = [tuple(r) for r in prefix_trie(turns, named).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(made | {5000: (), 5001: ()})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie(made)


def test_empty_tables_have_no_nodes(turns):
    assert prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0


def test_turns_are_numbered_across_blocks(spark):
    """One conversation holds nearly all turns, in no order, some repeated."""
    draw = random.Random(2)
    long = [(1, i // 2, "r", str(i // 2)) for i in range(3000)]
    rows = [*long, (0, 5, "r", "a"), (0, None, None, None), (2, 1, "r", "b")]
    draw.shuffle(rows)
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    assert got.select("block").distinct().count() > 1
    placed = {(r["conv_id"], r["place"]): r["text"] for r in got.collect()}
    assert placed == {(1, i + 1): str(i // 2) for i in range(3000)} | {(0, 1): "", (0, 2): "a", (2, 1): "b"}
