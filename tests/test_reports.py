"""Report jobs against plain computations on the same rows (sf0.01), and the
replace-by-run law of the evaluation report (rows made up for the test)."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from churnkit.plans import preparation, scoring
from churnkit.plans.training import append_evaluation_report
from churnkit.streaming import jobs as streams


def test_inbox_missing_report(spark, sf01):
    recs = scoring.typed_scoring_rows(spark, sf01).toPandas()
    got = {(r["file_name"], r["feature"]): (r["records"], r["missing"]) for r in scoring.inbox_missing_report(spark, sf01).collect()}
    feats = [c for c in recs.columns if c not in ("file_name", "line_no", "customer_id", "churn_label")]
    want = {}
    for name, grp in recs.groupby("file_name"):
        for f in feats:
            want[(name, f)] = (len(grp), int(grp[f].isna().sum()))
    assert got == want


def test_category_drift(spark, sf01):
    recs = scoring.typed_scoring_rows(spark, sf01).toPandas()
    enc = scoring._main_encoding(spark, sf01)
    files = pd.read_parquet(f"{sf01}/inbox_files.parquet").set_index("file_name")["landed_at"]
    want = {}
    for f, vocab in enc.vocabularies.items():
        bad = recs[recs[f].notna() & ~recs[f].isin(vocab)]
        for value, grp in bad.groupby(f):
            names = set(grp.file_name)
            want[(f, value)] = (len(grp), len(names), min(files[n] for n in names).to_pydatetime().replace(tzinfo=None))
    got = {
        (r["feature"], r["value"]): (r["records"], r["files"], r["first_landed"])
        for r in scoring.category_drift(spark, sf01).collect()
    }
    assert got == want


def test_batch_churn_rate(spark, sf01):
    scored = scoring.batch_score(spark, sf01).toPandas()
    rejects = scoring.scoring_rejects(spark, sf01).toPandas()
    rows = {r["file_name"]: r for r in scoring.batch_churn_rate(spark, sf01).collect()}
    valid = {r["file_name"] for r in scoring.input_manifest(spark, sf01).where("valid").collect()}
    assert set(rows) == valid
    for name, r in rows.items():
        s = scored[scored.file_name == name]
        assert r["scored"] == len(s)
        assert r["rejected"] == int((rejects.file_name == name).sum())
        assert r["predicted_churners"] == int((s.predicted_label == "Yes").sum())
        if len(s):
            assert abs(r["mean_probability"] - s.probability.mean()) < 1e-9
            assert abs(r["churn_share"] - (s.predicted_label == "Yes").mean()) < 1e-12
        else:
            assert r["churn_share"] is None and r["mean_probability"] is None


def test_seeded_sampling_shape(spark, sf01):
    rows = preparation.seeded_oversample_and_split(spark, sf01)
    labels = {r[0] for r in rows.select("churn_label").distinct().collect()}
    assert labels <= {"Yes", "No"}
    assert {r[0] for r in rows.select("split").distinct().collect()} <= {"train", "test"}
    stayers = rows.where("churn_label = 'No'").groupBy("_id").count().where("count > 1").count()
    assert stayers == 0
    churners = preparation.oversample_churners(spark, sf01).select("_id").distinct().count()
    assert rows.where("churn_label = 'Yes'").count() > churners


def test_evaluation_report_replaces_by_run(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = "run_id string, test_rows bigint, challenger_score double, champion_score double, gain double, accepted boolean, evaluated_at timestamp"
    now = datetime.datetime(2026, 1, 1)
    append_evaluation_report(spark.createDataFrame([("a", 10, 0.5, None, None, True, now)], schema), path)
    append_evaluation_report(spark.createDataFrame([("b", 10, 0.6, 0.5, 0.1, False, now)], schema), path)
    append_evaluation_report(spark.createDataFrame([("a", 12, 0.7, None, None, True, now)], schema), path)
    got = {r["run_id"]: r["test_rows"] for r in spark.read.parquet(path).collect()}
    assert got == {"a": 12, "b": 10}


def test_stream_dedupe_restart_adds_nothing(spark, sf01):
    first = streams.stream_dedupe_documents(spark, sf01).count()
    again = streams.stream_dedupe_documents(spark, sf01)
    assert again.count() == first == again.select("_id").distinct().count()
