"""Feature jobs against a NumPy computation from the prepared rows that the
DuckDB statement of the preparation returns (sf0.01)."""

import numpy as np
import pytest

from churnkit.plans import modeling
from churnkit.plans.preparation import COMPLETE_TRAINING_ROWS_SQL
from churnkit.spec import DEFAULT_SPEC
from tests.conftest import duck


@pytest.fixture(scope="module")
def expected(sf01):
    df = duck(sf01).execute(COMPLETE_TRAINING_ROWS_SQL).df()
    blocks = {}
    vocab = {}
    for c in DEFAULT_SPEC.categorical:
        counts = df[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode("utf-8")))
        vocab[c] = order
        idx = df[c].map({v: i for i, v in enumerate(order)}).to_numpy()
        k = len(order)
        block = np.zeros((len(df), max(k - 1, 0)))
        for i in range(k - 1):
            block[:, i] = (idx == i).astype(float)
        blocks[c] = block
    nums = [df[c].astype("float64").to_numpy().reshape(-1, 1) for c in DEFAULT_SPEC.numeric]
    raw = np.hstack([blocks[c] for c in DEFAULT_SPEC.categorical] + nums)
    std = raw.std(axis=0, ddof=1)
    scaled = np.where(std > 0, raw / np.where(std > 0, std, 1), 0.0)
    keys = list(zip(df["_id"], df["copy"]))
    labels = {k: v for k, v in zip(keys, df["churn_label"])}
    return keys, raw, scaled, blocks, labels, vocab


def _by_key(rows, col):
    return {(r["_id"], r["copy"]): np.array(r[col]) for r in rows}


def test_assemble_and_scale(spark, sf01, expected):
    keys, raw, scaled, _, _, _ = expected
    got_raw = _by_key(modeling.assemble_features(spark, sf01).collect(), "raw_features")
    got_scaled = _by_key(modeling.scale_features(spark, sf01).collect(), "scaled_features")
    assert set(got_raw) == set(keys)
    for i, k in enumerate(keys):
        assert np.allclose(got_raw[k], raw[i], rtol=1e-6, atol=1e-9)
        assert np.allclose(got_scaled[k], scaled[i], rtol=1e-6, atol=1e-9)


def test_feature_table_equals_scaled_features(spark, sf01, expected):
    keys, _, scaled, _, labels, _ = expected
    rows = modeling.build_feature_table(spark, sf01).collect()
    counts = {}
    for v in labels.values():
        counts[v] = counts.get(v, 0) + 1
    order = sorted(counts, key=lambda v: (-counts[v], v))
    index = {v: float(i) for i, v in enumerate(order)}
    got = {(r["_id"], r["copy"]): r for r in rows}
    for i, k in enumerate(keys):
        assert got[k]["label_index"] == index[labels[k]]
        assert np.allclose(np.array(got[k]["features"]), scaled[i], rtol=1e-6, atol=1e-9)


def test_one_hot_blocks(spark, sf01, expected):
    keys, _, _, blocks, _, _ = expected
    pos = {k: i for i, k in enumerate(keys)}
    rows = modeling.one_hot_encode(spark, sf01).collect()
    assert len(rows) == len(keys) * len(DEFAULT_SPEC.categorical)
    for r in rows:
        assert list(r["block"]) == list(blocks[r["feature"]][pos[(r["_id"], r["copy"])]])


def test_model_vocabulary_matches_query(spark, sf01, expected):
    *_, vocab = expected
    enc = modeling.main_run(spark, sf01).encoding()
    assert enc.vocabularies == vocab
