"""Near-duplicate vectors against all pairs, and preference pairs by hand."""

import numpy as np

from churnkit.llm.preference import format_pairs
from churnkit.llm.vectors import Passes, near_vectors


def test_vector_groups_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 32))
    dense = centres[0] + 0.07 * draw.standard_normal((150, 32))
    pairs = centres[1:] + 0.05 * draw.standard_normal((39, 32))
    matrix = np.concatenate([centres, dense, pairs, dense[:2]])
    rows = [(i, i % 2 if 40 <= i < 60 else 0, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(900, 0, None), (901, 0, [0.0] * 32), (902, 0, [float("nan")] * 32), (903, None, centres[0].tolist()), (904, 0, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, component string, links int")
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[1] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    lowest = np.arange(len(rows))
    for _ in rows:  # spread the smallest id along links
        lowest = np.minimum(lowest, np.where(near, lowest, len(rows)).min(axis=1))
    expected = {i: (int(near[i].sum()), int(lowest[i])) for i in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    # Small windows and blocks, so that groups exceed both.
    for exact in (False, True):
        got = near_vectors(table, Passes(window=8, block=40), exact).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
        assert near_vectors(table.limit(0), exact=exact).count() == 0


def test_pairs_in_a_narrow_cone_are_found(spark):
    """All vectors point nearly the same way; each has one close partner, and
    one vector is there 300 times."""
    draw = np.random.default_rng(8)
    base = 3 * draw.standard_normal(32) + draw.standard_normal((4000, 32))
    matrix = np.concatenate([base, base + 0.2 * draw.standard_normal(base.shape), np.repeat(base[:1], 300, axis=0)])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(matrix)], "vec_id long, label string, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(table, Passes(window=16)).collect()}
    links = np.array([got[i] for i in range(len(matrix))])
    assert (links <= expected).all()
    assert links[:8000].sum() >= 0.95 * expected[:8000].sum()
    assert links[8000:].tolist() == expected[8000:].tolist()


def test_common_turns_become_the_prompt(spark):
    """The turns are made up."""
    start = [(0, "system", "Be brief."), (1, "user", "Hi")]
    turns = [(1, side, *t) for side in ("chosen", "rejected") for t in start]
    turns += [(1, "chosen", 2, "assistant", "Hello!"), (1, "rejected", 2, "assistant", "What?"), (1, "rejected", 3, "user", "Hm")]
    turns += [(1, "rejected", 3, "user", "Hm")]  # repeated row
    turns += [(2, side, 0, None, None) for side in ("chosen", "rejected")]  # equal sides
    turns += [(3, "chosen", 0, "assistant", "Alone"), (None, "chosen", 0, "user", "x"), (4, "other", 0, "user", "x")]
    table = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    got = {(r["pair_id"], r["part"], r["turn"]): (r["text"], r["loss_spans"]) for r in format_pairs(table).collect()}
    assert set(got) == {
        (1, "prompt", 0), (1, "prompt", 1), (1, "chosen", 2), (1, "rejected", 2), (1, "rejected", 3), (2, "prompt", 0), (3, "chosen", 0),
    }
    text, [span] = got[1, "chosen", 2]
    assert text == "<|assistant|>\nHello!\n<|end|>\n"
    assert text[span["start"] : span["start"] + span["length"]] == "Hello!\n<|end|>\n"
    assert got[1, "prompt", 1] == ("<|user|>\nHi\n<|end|>\n", []) and got[1, "rejected", 3][1] == []
    assert format_pairs(table.limit(0)).count() == 0
