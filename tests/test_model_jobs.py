"""Laws of the jobs that retrain, calibrate, tune and explain the model."""

import hashlib
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnkit.operators import features as fe
from churnkit.plans import customers, retraining
from churnkit.plans.preparation import main_run
from churnkit.plans.profiling import clean_collection
from churnkit.spec import DEFAULT_SPEC as SPEC


def plain_isotonic(pairs: list[tuple[float, float]]) -> dict[float, float]:
    """Least-squares values that never fall, by pooling neighbours."""
    groups = defaultdict(list)
    for x, y in pairs:
        groups[x].append(y)
    blocks = []
    for x in sorted(groups):
        blocks.append([sum(groups[x]), len(groups[x]), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    return {x: total / n for total, n, xs in blocks for x in xs}


def test_months_are_gated_in_turn(spark, sf001):
    rows = sorted(retraining.monthly_retraining(spark, sf001).collect(), key=lambda r: r["month"])
    assert [r["month"] for r in rows] == [date(2026, m, 1) for m in range(2, 7)]
    docs = clean_collection(spark, sf001).toPandas()
    written = dict(zip(docs["_id"], docs["written_at"]))
    since = docs.dropna(subset="customer_id").groupby("customer_id")["written_at"].min()
    prepared = [written[r["_id"]] for s in ("train", "test") for r in main_run(spark, sf001).complete_rows(s).select("_id").collect()]
    tests = customers.co.complete_cases(customers.co.typed_training_view(clean_collection(spark, sf001), SPEC), SPEC.model_columns)
    tests = [r for r in tests.collect() if r["churn_label"] in ("Yes", "No") and r["customer_id"]]
    champion = None
    for r in rows:
        month = r["month"].strftime("%Y-%m-%d")
        assert r["train_rows"] == sum(str(w) < month for w in prepared)
        assert r["test_rows"] == sum(str(written[t["_id"]])[:7] == month[:7] and str(since[t["customer_id"]]) >= month for t in tests)
        assert r["champion_month"] == champion and (r["champion_score"] is None) == (champion is None)
        assert r["accepted"] == (champion is None or round(r["challenger_score"] - r["champion_score"], 12) >= 0.2)
        champion = r["month"] if r["accepted"] else champion


def test_a_month_without_new_customers_is_not_accepted(spark, sf001, tmp_path):
    """All documents are from January, so no later month has test rows."""
    docs = spark.read.parquet(f"{sf001}/subscriber_records.parquet")
    docs.withColumn("written_at", F.lit("2026-01-05").cast("timestamp")).write.parquet(str(tmp_path / "subscriber_records.parquet"))
    for r in retraining.monthly_retraining(spark, str(tmp_path)).collect():
        assert r["train_rows"] > 0 and r["test_rows"] == 0 and not r["accepted"]
        assert r["challenger_score"] is None and r["gain"] is None


def test_share_right_counts_unknown_categories_as_wrong(spark, sf001):
    run = main_run(spark, sf001)
    rows = run.complete_rows("train").limit(40)
    right = retraining.share_right(run.model(), rows, rows.count())
    unknown = rows.withColumn("contract", F.lit("never seen"))
    assert right > 0 and retraining.share_right(run.model(), unknown, 40) == 0
    assert fe.scorable(run.encoding(), unknown).count() == 0
