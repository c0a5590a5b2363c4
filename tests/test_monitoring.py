"""Weekly drift and prediction outcomes against plain pandas readings."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from churnkit.plans import monitoring, scoring


def test_week_starts_on_monday_utc(spark):
    moments = ["2026-01-04 23:59:59", "2026-01-05 00:00:00", "2026-01-11 12:00:00", "1969-12-31 00:00:00"]
    rows = spark.createDataFrame([(m,) for m in moments], "at string")
    got = [r[0] for r in rows.select(monitoring.week_of(F.col("at").cast("timestamp"))).collect()]
    assert [str(d) for d in got] == ["2025-12-29", "2026-01-05", "2026-01-05", "1969-12-29"]


def test_drift_by_feature(spark, sf001):
    got = {(r["week"], r["feature"]): (r["records"], r["unseen"], r["unseen_share"]) for r in monitoring.drift_by_feature(spark, sf001).collect()}
    records = scoring.typed_scoring_rows(spark, sf001).toPandas()
    landed = pd.read_parquet(f"{sf001}/inbox_files.parquet").set_index("file_name")["landed_at"]
    days = [landed[name].date() for name in records["file_name"]]
    records["week"] = [day - datetime.timedelta(days=day.weekday()) for day in days]
    known = {}
    for row in scoring.category_drift(spark, sf001).collect():
        known.setdefault(row["feature"], set()).add(row["value"])
    features = {feature for _, feature in got}
    assert len(features) == 16 and known
    want = {}
    for week, part in records.groupby("week"):
        for feature in features:
            unseen = int(part[feature].isin(known.get(feature, set())).sum())
            want[week, feature] = (len(part), unseen, unseen / len(part))
    assert got == want


def test_prediction_outcomes(spark, sf001):
    got = monitoring.prediction_outcomes(spark, sf001).collect()
    documents = pd.read_parquet(f"{sf001}/subscriber_records.parquet").drop_duplicates("_id")
    landed = pd.read_parquet(f"{sf001}/inbox_files.parquet").set_index("file_name")["landed_at"]
    last = {}
    for row in documents.to_dict("records"):
        if (row["churn_label"] or "").strip() in ("Yes", "No") and (row["customer_id"] or "").strip():
            key = row["customer_id"].strip()
            last[key] = max(last.get(key, (row["written_at"], "", "")), (row["written_at"], row["_id"], row["churn_label"].strip()))
    scored = scoring.batch_score(spark, sf001).where("customer_id is not null")
    assert len(got) == scored.count() > 0
    found = 0
    for r in got:
        at, doc_id, label = last.get(r["customer_id"], (None, None, None))
        if at is None or at <= landed[r["file_name"]]:
            assert (r["outcome_id"], r["outcome_at"], r["churn_label"], r["correct"]) == (None,) * 4
        else:
            found += 1
            assert (r["outcome_id"], r["churn_label"], r["correct"]) == (doc_id, label, label == r["predicted_label"])
    assert found
