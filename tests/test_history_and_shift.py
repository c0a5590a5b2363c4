"""Customer histories merged in any order, and distances of distributions."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from churnkit.operators.merge import history_table
from churnkit.plans import customers, monitoring, profiling, scoring
from churnkit.spec import DEFAULT_SPEC as SPEC

DOCUMENTS = "customer string, at timestamp, id string, plan string, status string"


def plain_periods(rows: list[tuple]) -> set[tuple]:
    found = set()
    for customer, docs in groupby(sorted(set(rows), key=lambda r: r[:3]), key=lambda r: r[0]):
        periods = [(state, list(group)) for state, group in groupby(docs, key=lambda r: r[3:])]
        starts = [group[0][1] for _, group in periods] + [None]
        found |= {(customer, i + 1, starts[i], starts[i + 1], len(group), *state) for i, (state, group) in enumerate(periods)}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_history_does_not_depend_on_batches(spark, tmp_path, seed):
    """Made-up documents of few customers whose plans come and go."""
    draw = random.Random(seed)
    start = datetime(2026, 1, 1)
    rows = [
        (f"c{draw.randint(0, 5)}", start + timedelta(days=draw.randint(0, 30)), f"d{i}", draw.choice(["a", "b", None]), draw.choice(["x", None]))
        for i in range(80)
    ]
    table = history_table(spark, str(tmp_path / "t"), "customer", ("at", "id"), ["plan", "status"])
    draw.shuffle(rows)
    batches = [rows[:20], rows[20:50], rows[10:30], [(None, start, "d", "a", "x")], rows[50:], rows[:5]]
    for number, batch in enumerate(batches):
        got = table.merge(spark.createDataFrame(batch, DOCUMENTS), str(number))
    found = [(r["customer"], r["period"], r["valid_from"], r["valid_to"], len(r["records"]), r["plan"], r["status"]) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_periods(rows)


def test_history_of_the_collection(spark, sf001):
    columns = ["churn_label", *SPEC.categorical]
    docs = profiling.clean_collection(spark, sf001).where("customer_id is not null").collect()
    expected = plain_periods([(r["customer_id"], r["written_at"], r["_id"], *[r[c] for c in columns]) for r in docs])
    assert {tuple(r) for r in customers.customer_history(spark, sf001).collect()} == expected


def plain_shift(week: np.ndarray, known: np.ndarray, numeric: bool) -> float | None:
    if not len(week) or not len(known):
        return None
    values = np.unique(np.concatenate([week, known]))
    if numeric:
        return max(abs(float(np.mean(week <= x)) - float(np.mean(known <= x))) for x in values)
    return sum(abs(float(np.mean(week == x)) - float(np.mean(known == x))) for x in values) / 2


def test_shift_against_all_values(spark, sf01):
    got = {(r["week"], r["feature"]): (r["present"], r["shift"]) for r in monitoring.feature_shift(spark, sf01).collect()}
    known = profiling.typed_training_view(spark, sf01).toPandas()
    records = scoring.typed_scoring_rows(spark, sf01).toPandas()
    landed = {r["file_name"]: r["landed_at"].date() for r in spark.read.parquet(f"{sf01}/inbox_files.parquet").collect()}
    weeks = records["file_name"].map(lambda f: landed[f] - timedelta(days=landed[f].weekday()))
    assert set(got) == {(w, f) for w in set(weeks) for f in SPEC.features}
    for (week, feature), (present, shift) in got.items():
        numeric = feature in SPEC.numeric
        mine = records[weeks == week][feature].dropna().to_numpy(dtype=float if numeric else str)
        expected = plain_shift(mine, known[feature].dropna().to_numpy(dtype=float if numeric else str), numeric)
        assert present == len(mine) and shift == pytest.approx(expected, abs=1e-9)


def test_equal_distributions_have_not_moved(spark, sf001, tmp_path):
    known = profiling.typed_training_view(spark, sf001)
    seen = known.selectExpr("date'2026-01-05' as week", *SPEC.features)
    rows = monitoring.distribution_shift(seen.unionByName(seen), known, str(tmp_path / "a")).collect()
    assert len(rows) == 19 and {r["shift"] for r in rows} == {0.0} and {r["week"] for r in rows} == {date(2026, 1, 5)}
    none = monitoring.distribution_shift(seen, known.limit(0), str(tmp_path / "b")).collect()
    assert len(none) == 19 and {r["shift"] for r in none} == {None}
