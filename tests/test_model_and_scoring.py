"""Laws of training, gating, publishing and scoring on the sf0.01 tables."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnkit.operators import evaluate as ev
from churnkit.operators import merge
from churnkit.plans import customers, modeling, scoring
from churnkit.plans.preparation import main_run
from churnkit.plans.workspace import MODEL_NAME, Workspace
from churnkit.sources.model_store import ModelStore
from churnkit.spec import DEFAULT_SPEC
from churnkit.streaming import jobs as streams


def test_test_scores_rank_churners(spark, sf01):
    scores = modeling.train_churn_model(spark, sf01)
    assert scores.where("probability < 0 OR probability > 1").count() == 0
    labeled = scores.select((F.col("churn_label") == "Yes").cast("double").alias("label"), "probability")
    auc = ev.ranking_metrics(labeled, "label", "probability").first()["area_under_roc"]
    assert auc >= 0.70
    bad = scores.where(
        ((F.col("probability") > 0.5) & (F.col("predicted_label") != "Yes"))
        | ((F.col("probability") <= 0.5) & (F.col("predicted_label") != "No"))
    )
    assert bad.count() == 0


def test_model_round_trip_is_exact(spark, sf01):
    rt = modeling.model_round_trip(spark, sf01)
    assert rt.count() == modeling.train_churn_model(spark, sf01).count()
    assert rt.where(~F.col("same")).count() == 0


def test_boosting_loss_by_round(spark, sf01):
    rows = modeling.boosting_loss_by_iteration(spark, sf01).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, 21))
    assert all(0 < r["train_loss"] < math.inf and 0 < r["test_loss"] < math.inf for r in rows)
    assert rows[-1]["train_loss"] < rows[0]["train_loss"]
    # Brute force for the first rows of the feature table: margins from the
    # individual trees and their weights.
    run = modeling.main_run(spark, sf01)
    trees = run.model().stages[-1]
    sample = run.feature_table().orderBy("_id", "copy").limit(200).collect()
    pos = run.encoding().positive_index
    for r_idx in (0, 9, 19):
        loss = 0.0
        for row in sample:
            v = Vectors.dense(row["features"])
            m = sum(w * t.predict(v) for t, w in list(zip(trees.trees, trees.treeWeights))[: r_idx + 1])
            p1 = 1.0 / (1.0 + math.exp(-2 * m))
            y = 1.0 if row["label_index"] == 1.0 else 0.0
            loss += -(y * math.log(p1) + (1 - y) * math.log(1 - p1))
        brute = loss / len(sample)
        from pyspark.ml.functions import array_to_vector

        df = spark.createDataFrame(sample).select("label_index", array_to_vector("features").alias("features"))
        ours = [v / 2 for v in trees.evaluateEachIteration(df)][r_idx]
        assert ours == pytest.approx(brute, rel=1e-9)
    assert pos in (0, 1)


def test_gate_and_publish(spark, sf01):
    row = modeling.train_and_promote(spark, sf01).first()
    gate = modeling.evaluate_and_gate(spark, sf01).first()
    assert row["test_rows"] == gate["test_rows"]
    assert gate["accepted"] is True and gate["champion_score"] is None
    listing_max = modeling.list_model_versions(spark, sf01).where(F.col("model_name") == MODEL_NAME).agg(F.max("version")).first()[0]
    assert row["version"] > listing_max
    again = modeling.train_and_promote(spark, sf01).first()
    assert again["version"] == row["version"]
    store = ModelStore(spark, Workspace(spark, sf01).store_dir)
    assert store.registry().where(F.col("run_id") == main_run(spark, sf01).model_run).count() == 1
    published = modeling.publish_model_version(spark, sf01).first()
    assert published["version"] == row["version"]
    assert published["object_key"] == f"models/{MODEL_NAME}/{row['version']}/model.zip"


def test_batch_scoring_laws(spark, sf01):
    scored = scoring.batch_score(spark, sf01)
    rejects = scoring.scoring_rejects(spark, sf01)
    records = scoring.typed_scoring_rows(spark, sf01)
    assert scored.count() + rejects.count() == records.count()
    keys = scored.select("file_name", "line_no").union(rejects.select("file_name", "line_no"))
    assert keys.distinct().count() == records.count()
    feats = list(DEFAULT_SPEC.features)
    joined = records.join(scored, ["file_name", "line_no"])
    per_features = joined.groupBy(*feats).agg(F.countDistinct("probability").alias("n"))
    assert per_features.where("n > 1").count() == 0
    sink = scoring.prediction_sink(spark, sf01)
    assert sink.drop("run_id").exceptAll(scored).count() == 0 and scored.exceptAll(sink.drop("run_id")).count() == 0
    preview = scoring.prediction_preview(spark, sf01).collect()
    first = scored.orderBy("file_name", "line_no").limit(10).collect()
    assert [(r["file_name"], r["line_no"]) for r in preview] == [(r["file_name"], r["line_no"]) for r in first]


def test_stream_scoring_equals_batch(spark, sf01):
    batch = scoring.batch_score(spark, sf01)
    stream = streams.stream_score_inbox(spark, sf01).drop("landed_at")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
    again = streams.stream_score_inbox(spark, sf01)
    assert again.count() == batch.count()


def test_stream_manifest_equals_batch(spark, sf01):
    m = scoring.input_manifest(spark, sf01)
    s = streams.stream_inbox_manifest(spark, sf01).drop("landed_at")
    assert s.exceptAll(m).count() == 0 and m.exceptAll(s).count() == 0


def test_stream_dedupe_equals_clean_documents(spark, sf01):
    from churnkit.plans.profiling import clean_collection

    s = streams.stream_dedupe_documents(spark, sf01)
    docs = clean_collection(spark, sf01)
    assert s.count() == docs.count() == s.select("_id").distinct().count()
    assert s.exceptAll(docs).count() == 0


def test_merge_is_order_independent(spark, sf01, tmp_path):
    from churnkit.plans.profiling import clean_collection

    docs = clean_collection(spark, sf01).where("customer_id IS NOT NULL")
    a = docs.where("written_at < timestamp'2026-03-15'")
    b = docs.where("written_at >= timestamp'2026-03-15'")
    expected = customers.merge_customer_snapshot(spark, sf01)
    table = merge.latest_table(spark, str(tmp_path / "t"), "customer_id", ["written_at", "_id"])
    few = docs.limit(3)
    for batch_id, batch in {"b": b, "a": a, "b-again": b, "none": a.limit(0), "few": few}.items():
        got = table.merge(batch, batch_id)
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # The last merge rewrote only what it touched, and reading follows the list.
    read = {f.rsplit("/", 3)[1] for f in table.current().inputFiles()}
    assert len(read) > 1 and all(name.startswith("rows-") for name in read)


def test_latest_prediction_per_customer(spark, sf01):
    cur = scoring.merge_latest_predictions(spark, sf01)
    assert cur.count() == cur.select("customer_id").distinct().count()
    scored = scoring.batch_score(spark, sf01).where("customer_id IS NOT NULL")
    assert cur.count() == scored.select("customer_id").distinct().count()


def test_current_customers_scored(spark, sf01):
    scored = customers.score_current_customers(spark, sf01)
    assert scored.count() == scored.select("customer_id").distinct().count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0


def test_stored_records_tell_why_they_are_rejected(spark, sf01, tmp_path):
    """Rejects and predictions both follow the one check made while parsing."""
    main = scoring.scoring_run(spark, sf01)
    run = scoring.BatchScoring(main.ws, "checked", main.model, store_root=f"{tmp_path}/scoring")
    run.run()
    columns = ["file_name", "line_no", "reason", "feature"]
    stored = spark.read.parquet(run.store.records_path)
    told, rejects = stored.where("reason is not null").select(columns), run.store.rejects().select(columns)
    assert rejects.count() > 0 and sorted(told.collect()) == sorted(rejects.collect())
    assert run.store.predictions().count() + rejects.count() == stored.count()
    assert "reason" not in run.store.records().columns
