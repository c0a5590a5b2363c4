"""Hand-worked boundary cases of the operators, on small rows built here.
All values below are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from churnkit.functions.text import clean_string, parse_float
from churnkit.operators import evaluate as ev
from churnkit.operators import features as fe
from churnkit.operators import prepare as pr
from churnkit.operators import profile as pf
from churnkit.sources import collection as co
from churnkit.sources.csvfiles import read_csv_by_name, write_csv
from churnkit.sources.model_store import choose_version, list_versions
from churnkit.spec import DEFAULT_SPEC


def test_cleaning_blanks_and_padding(spark):
    df = spark.createDataFrame([(" ",), ("",), (None,), (" x ",), ("NaN",), ("1.5",), ("\tA b\r\n",)], "v string")
    got = [r[0] for r in df.select(clean_string(F.col("v"))).collect()]
    assert got == [None, None, None, "x", "NaN", "1.5", "A b"]


def test_float_parsing_and_complete_cases(spark):
    vals = [" ", "", None, "x", "NaN", "1.5", "1,234.50", "n/a", "12", "-3e2", "Infinity", "1e9999"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    parsed = df.select(parse_float(clean_string(F.col("v")), "float").alias("f"))
    got = [r[0] for r in parsed.collect()]
    assert got[:4] == [None, None, None, None]
    assert math.isnan(got[4])
    assert got[5] == 1.5 and got[6] is None and got[7] is None and got[8] == 12.0 and got[9] == -300.0
    assert got[10] == float("inf") and got[11] == float("inf")
    kept = co.complete_cases(parsed, ["f"]).collect()
    assert sorted(r[0] for r in kept) == [-300.0, 1.5, 12.0, float("inf"), float("inf")]


def test_csv_binds_by_name(spark, tmp_path):
    df = spark.createDataFrame([("B", "A")], "b string, a string")
    write_csv(df, str(tmp_path / "t"))
    from pyspark.sql.types import StringType, StructField, StructType

    back = read_csv_by_name(spark, str(tmp_path / "t"), StructType([StructField("a", StringType()), StructField("b", StringType())]))
    assert back.collect()[0].asDict() == {"a": "A", "b": "B"}


def test_missing_threshold_is_strict(spark):
    rows = [(i, None if i < 2 else "x", None if i < 3 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "id int, two string, three string")
    report = pf.missing_report(df)
    drop = {r["column_name"]: r["reason"] for r in pf.columns_to_drop(report).collect()}
    assert "two" not in drop
    assert drop["three"] == "missing"


def test_missing_report_of_no_rows(spark):
    df = spark.createDataFrame([], "a string")
    r = pf.missing_report(df).collect()[0]
    assert (r["total_row"], r["missing_row"], r["missing_percentage"]) == (0, 0, None)


def test_rebalance_drops_other_labels(spark):
    df = spark.createDataFrame(
        [("1", "c1", "Yes"), ("2", "c2", "No"), ("3", "c3", "yes"), ("4", "c4", None)],
        "_id string, customer_id string, churn_label string",
    )
    out = pr.rebalance_keyed(df).select("churn_label").distinct().collect()
    assert {r[0] for r in out} <= {"Yes", "No"}
    assert pr.rebalance_keyed(df).where("churn_label = 'No'").count() == 1


def _rows_for_encoding(spark):
    # Made-up training rows: one categorical with values b, a, c, c and two
    # numeric columns, one constant.
    return spark.createDataFrame(
        [("No", "b", 1, 5.0, 5.0), ("Yes", "a", 2, 5.0, 5.0), ("No", "c", 3, 5.0, 5.0), ("No", "c", 6, 5.0, 5.0)],
        "churn_label string, cat string, tenure_months int, monthly_charges float, total_charges float",
    )


def test_vocabulary_one_hot_and_scaling(spark):
    import dataclasses

    spec = dataclasses.replace(DEFAULT_SPEC, categorical=("cat",))
    rows = _rows_for_encoding(spark)
    vocab = {r["value"]: r["category_index"] for r in fe.category_vocabulary(rows, spec).collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2}
    enc = fe.fit_encoding(rows, spec)
    assert enc.labels == ["No", "Yes"]
    out = fe.encode(enc, rows).select("cat", fe.features_array(fe.RAW_FEATURES).alias("raw"), fe.features_array().alias("scaled"))
    got = {r["cat"]: (r["raw"], r["scaled"]) for r in out.collect()}
    assert got["c"][0][:2] == [1.0, 0.0] and got["a"][0][:2] == [0.0, 1.0] and got["b"][0][:2] == [0.0, 0.0]
    std = list(enc.scaler.std.toArray())
    assert std[2] == pytest.approx(2.1602, abs=1e-4) and std[3] == 0.0
    first = [r for r in out.collect() if r["cat"] == "b"][0]["scaled"]
    assert first[2] == pytest.approx(0.4629, abs=1e-4) and first[3] == 0.0


def test_gate_scenarios(spark):
    df = spark.createDataFrame(
        [(None, 0.1), (0.5, 0.7), (0.5, 0.69), (0.81, 1.0)], "champion_score double, challenger_score double"
    )
    got = [r["accepted"] for r in ev.promotion_gate(df).collect()]
    assert got == [True, True, False, False]


def test_latest_version_is_numeric(spark):
    listing = spark.createDataFrame(
        [("models/m/9/model.zip",), ("models/m/10/model.zip",), ("models/m/2024/README.txt",), ("models/m/v99/model.zip",)],
        "object_key string",
    ).withColumn("modified_at", F.current_timestamp())
    row = choose_version(list_versions(listing), "m").collect()[0]
    assert (row["version"], row["versions"]) == (10, 2)
    assert choose_version(list_versions(listing), "m", pinned=7).count() == 0


def test_ranking_areas(spark):
    neg = [0.1, 0.2, 0.2, 0.3, 0.4, 0.7]
    pos = [0.3, 0.45, 0.8, 0.9]
    df = spark.createDataFrame([(0.0, s) for s in neg] + [(1.0, s) for s in pos], "label double, score double")
    r = ev.ranking_metrics(df).collect()[0]
    assert r["area_under_roc"] == pytest.approx(0.854167, abs=1e-6)
    assert r["area_under_pr"] == pytest.approx(0.823512, abs=1e-6)
    one_class = spark.createDataFrame([(1.0, 0.3)], "label double, score double")
    assert ev.ranking_metrics(one_class).collect()[0]["area_under_roc"] is None


def test_metric_values(spark):
    conf = spark.createDataFrame(
        [(0.0, 0.0, 5), (0.0, 1.0, 1), (1.0, 0.0, 2), (1.0, 1.0, 2)], "label double, prediction double, rows bigint"
    )
    got = {r["metric"]: r["value"] for r in ev.metrics(conf).collect()}
    want = {
        "weightedRecall": 0.7, "weightedTruePositiveRate": 0.7, "f1": 0.690110, "weightedFMeasure": 0.690110,
        "weightedPrecision": 0.695238, "weightedFalsePositiveRate": 0.366667, "recallByLabel": 0.833333,
        "truePositiveRateByLabel": 0.833333, "falsePositiveRateByLabel": 0.5, "precisionByLabel": 0.714286,
        "fMeasureByLabel": 0.769231,
    }
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6), k


def test_metrics_division_by_zero_is_null(spark):
    conf = spark.createDataFrame([(1.0, 1.0, 3), (1.0, 0.0, 1)], "label double, prediction double, rows bigint")
    got = {r["metric"]: r["value"] for r in ev.metrics(conf).collect()}
    assert got["recallByLabel"] is None
    assert got["weightedFalsePositiveRate"] is None
    assert got["precisionByLabel"] == 0.0


def test_metrics_agree_with_spark_evaluator(spark, sf01):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from churnkit.plans.profiling import labeled_documents

    scored = labeled_documents(spark, sf01).select(
        (F.col("churn_label") == "Yes").cast("double").alias("label"),
        F.coalesce(F.col("churn_score") >= 60, F.lit(False)).cast("double").alias("prediction"),
    )
    conf = ev.confusion(scored)
    ours = {r["metric"]: r["value"] for r in ev.metrics(conf).collect()}
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricLabel=0.0)
    for name in ev.METRICS:
        theirs = evaluator.setMetricName(name).evaluate(scored)
        assert ours[name] == pytest.approx(theirs, abs=1e-12), name
    one = ev.metric(conf, "weightedRecall").collect()[0]
    assert one["value"] == pytest.approx(ours["weightedRecall"])


_HEADER = (
    "CustomerID,Gender,Senior Citizen,Partner,Dependents,Phone Service,Multiple Lines,Internet Service,"
    "Online Security,Online Backup,Device Protection,Tech Support,Streaming TV,Streaming Movies,Contract,"
    "Paperless Billing,Payment Method,Tenure Months,Monthly Charges,Total Charges"
)


def test_header_check_cases(spark):
    import datetime

    from churnkit.sources import inbox

    names = _HEADER.split(",")
    reordered = ",".join(reversed(names)) + ",Churn Label"
    unlabelled = " " + ",".join(n.upper() for n in names) + "\r"
    no_contract = ",".join(n for n in names if n != "Contract")
    quoted = ",".join(f'"{n}"' for n in names)
    when = datetime.datetime(2026, 1, 1)
    # Made-up inbox listing and header lines.
    files = spark.createDataFrame(
        [("a.csv", 10, when), ("b.CSV", 10, when), ("c.csv", 10, when), ("d.csv", 0, when), ("e.csv.tmp", 5, when), ("f.csv", 5, when)],
        "file_name string, size_bytes bigint, landed_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, "a.csv", 0, reordered), (2, "b.CSV", 3, unlabelled), (3, "b.CSV", 4, "x"), (4, "c.csv", 0, no_contract),
         (5, "e.csv.tmp", 0, _HEADER), (6, "f.csv", 1, quoted)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )
    got = {r["file_name"]: r for r in inbox.input_manifest(files, lines).collect()}
    assert got["a.csv"]["valid"] and got["b.CSV"]["valid"] and got["f.csv"]["valid"]
    assert not got["c.csv"]["valid"] and list(got["c.csv"]["missing_columns"]) == ["Contract"]
    assert not got["d.csv"]["valid"] and got["d.csv"]["header_fields"] is None and len(got["d.csv"]["missing_columns"]) == 19
    assert not got["e.csv.tmp"]["valid"] and got["e.csv.tmp"]["missing_columns"] == []
    assert got["b.CSV"]["header_fields"] == 20 and got["a.csv"]["header_fields"] == 21


def test_rejects_unseen_category_and_null_number(spark):
    import dataclasses

    spec = dataclasses.replace(DEFAULT_SPEC, categorical=("cat",))
    enc = fe.fit_encoding(_rows_for_encoding(spark), spec)
    # Made-up scoring records: one unseen category, one null numeric, one
    # infinite charge, one clean row.
    recs = spark.createDataFrame(
        [(1, "z", 3, 5.0, 5.0), (2, "a", None, 5.0, 5.0), (3, "b", 2, float("inf"), 5.0), (4, "c", 1, 5.0, 5.0)],
        "line_no int, cat string, tenure_months int, monthly_charges float, total_charges float",
    )
    got = {r["line_no"]: (r["reason"], r["feature"]) for r in fe.mark_rejected(enc, recs).collect()}
    assert got == {
        1: ("unseen_category", "cat"),
        2: ("missing_feature", "tenure_months"),
        3: ("bad_number", "monthly_charges"),
        4: (None, None),
    }
    # Scoring of whole customers takes infinite numbers as they are.
    assert {r["line_no"] for r in fe.scorable(enc, recs, finite=False).collect()} == {3, 4}


def test_collection_reads_json_documents(spark, sf001, tmp_path):
    raw = co.read_collection(spark, f"{sf001}/subscriber_records.parquet")
    fmt = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    raw.write.mode("overwrite").options(**fmt).json(str(tmp_path / "docs"))
    back = co.read_collection(spark, str(tmp_path / "docs"), fmt="json", options=fmt)
    assert back.columns == raw.columns
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
