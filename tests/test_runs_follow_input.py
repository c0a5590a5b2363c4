"""Stored results belong to the input they were made from."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit.operators import evaluate as ev
from churnkit.operators import model as mo
from churnkit.plans import customers, modeling, preparation, scoring
from churnkit.plans.modeling import champion
from churnkit.plans.training import TrainingRun
from churnkit.plans.workspace import MODEL_NAME, Workspace
from churnkit.sources.collection import read_collection
from churnkit.streaming import jobs as streams


@pytest.fixture
def folder(spark, sf001, tmp_path):
    """A data folder whose collection is a folder of part files."""
    for name in ("inbox_files", "inbox_lines", "model_objects"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    rows = spark.read.parquet(os.path.join(sf001, "subscriber_records.parquet"))
    rows.limit(100).repartition(3).write.parquet(str(tmp_path / "subscriber_records.parquet"))
    return tmp_path


def test_snapshot_follows_a_grown_table(spark, sf001, folder):
    table = str(folder / "subscriber_records.parquet")
    assert preparation.ingest_snapshot(spark, str(folder)).count() == 100
    spark.read.parquet(os.path.join(sf001, "subscriber_records.parquet")).limit(50).write.mode("append").parquet(table)
    assert preparation.ingest_snapshot(spark, str(folder)).count() == 150


def test_data_folders_do_not_share_results(spark, sf001, folder):
    whole = spark.read.parquet(os.path.join(sf001, "subscriber_records.parquet")).count()
    assert preparation.ingest_snapshot(spark, sf001).count() == whole
    assert preparation.ingest_snapshot(spark, str(folder)).count() == 100


def test_stream_reads_tables_stored_as_folders(spark, folder):
    ids = spark.read.parquet(str(folder / "subscriber_records.parquet")).select("_id").distinct().count()
    assert streams.stream_dedupe_documents(spark, str(folder)).count() == ids


def test_stream_begins_anew_when_a_file_was_rewritten(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "subscriber_records.parquet"))
    target = str(tmp_path / "subscriber_records.parquet")
    pq.write_table(table.slice(0, 100), target)
    assert 0 < streams.stream_dedupe_documents(spark, str(tmp_path)).count() <= 100
    pq.write_table(table, target)
    for _ in range(2):
        assert streams.stream_dedupe_documents(spark, str(tmp_path)).count() == len(set(table["_id"].to_pylist()))
    # A new file goes on with the same stream.
    folder = Workspace(spark, str(tmp_path)).lasting_folder("stream-snapshot", "subscriber_records")
    pq.write_table(table.slice(0, 5), str(tmp_path / "subscriber_records_2.parquet"))
    assert Workspace(spark, str(tmp_path)).lasting_folder("stream-snapshot", "subscriber_records") == folder


def test_a_new_model_scores_all_files_again(spark, sf001, tmp_path):
    """Predictions of two model versions never stand side by side."""
    for name in ("subscriber_records", "inbox_files", "inbox_lines", "model_objects"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    data = str(tmp_path)
    before = {(r["file_name"], r["line_no"]): r["probability"] for r in scoring.batch_score(spark, data).collect()}
    ws = Workspace(spark, data)
    run = TrainingRun(ws, "other")
    other = mo.compose(run.encoding(), mo.train_trees(run.feature_table(), rounds=2))
    version = run.store.publish(other, MODEL_NAME, "other").first()["version"]
    after = {(r["file_name"], r["line_no"]): r["probability"] for r in scoring.batch_score(spark, data).collect()}
    assert after.keys() == before.keys() and len(set(after.values())) > 1
    assert all(after[k] != before[k] for k in after)
    pinned = scoring.scoring_run(spark, data, pinned=version)
    assert {r["probability"] for r in pinned.store.predictions().collect()} == set(after.values())


def test_customers_with_infinite_numbers_are_scored(spark, sf001, tmp_path):
    for name in ("inbox_files", "inbox_lines", "model_objects"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    table = pd.read_parquet(os.path.join(sf001, "subscriber_records.parquet"))
    run = TrainingRun(Workspace(spark, sf001), "main")
    tested = run.test_scores().where("copy = 1").first()
    # Made up: a bill beyond all numbers for a customer of the test side.
    table.loc[table["customer_id"] == tested["customer_id"], "total_charges"] = "Infinity"
    table.to_parquet(tmp_path / "subscriber_records.parquet", coerce_timestamps="us")
    data = str(tmp_path)
    customer = F.col("customer_id") == tested["customer_id"]
    assert modeling.train_churn_model(spark, data).where(customer).count()
    assert customers.score_current_customers(spark, data).where(customer).count() == 1


def test_missing_declared_column_fails_and_is_named(spark, folder, tmp_path):
    path = str(tmp_path / "narrow.parquet")
    spark.read.parquet(str(folder / "subscriber_records.parquet")).drop("contract").write.parquet(path)
    with pytest.raises(ValueError, match="contract"):
        read_collection(spark, path)


def test_publishing_before_the_gate_changes_no_decision(spark, sf001, tmp_path):
    for name in ("subscriber_records", "inbox_files", "inbox_lines", "model_objects"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    run = TrainingRun(Workspace(spark, str(tmp_path)), "first")
    version = run.publish().first()["version"]
    gate = run.gate().first()
    assert gate["accepted"] and gate["champion_score"] is None
    assert run.train_and_promote().first()["version"] == version
    report = spark.read.parquet(run.ws.path("evaluation_report"))
    assert report.where(F.col("run_id") == "first").count() == 1
    assert run.store.latest(MODEL_NAME)[0] == version
    champion(spark, str(tmp_path), pinned=version)
    with pytest.raises(ValueError, match="no version 5"):
        champion(spark, str(tmp_path), pinned=5)


def test_rejects_are_written_under_the_run_id(spark, sf001):
    rows = scoring.scoring_rejects(spark, sf001).count()
    store = scoring.ScoringStore(spark, Workspace(spark, sf001).path("inbox"))
    written = spark.read.parquet(store.rejects_path)
    assert rows and written.where(F.col("run_id") == scoring.MAIN_SCORING_RUN).count() == rows


def test_unscored_rows_count_in_ranking_totals(spark):
    # Thresholds 0.9 and 0.4 reach one positive and one negative; one of each has no score.
    rows = [(1.0, 0.9), (0.0, 0.4), (1.0, None), (0.0, None)]
    got = ev.ranking_metrics(spark.createDataFrame(rows, "label double, score double")).first()
    assert (got["positives"], got["negatives"]) == (2, 2)
    # ROC through (0, .5), (.5, .5), (1, 1); PR from (0, 1) to (.5, 1) and down to (.5, .5).
    assert got["area_under_roc"] == pytest.approx(0.25 + 0.375)
    assert got["area_under_pr"] == pytest.approx(0.5)
