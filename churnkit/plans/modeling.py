"""Feature, training, evaluation and model-store jobs.

They share the training run of the workspace (run id ``main``): the first
job that needs a stage runs it, later ones read its stored output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from churnkit.operators import evaluate as ev
from churnkit.operators import features as fe
from churnkit.operators import model as mo
from churnkit.plans.preparation import MAIN_RUN, main_run
from churnkit.plans.profiling import SPEC
from churnkit.plans.training import TrainingRun
from churnkit.plans.workspace import MODEL_NAME, Workspace
from churnkit.sources.model_store import ModelStore, choose_version, list_versions

# Second run id, trained after the main run and gated against its model.
RETRAIN_RUN = "retrain"


def _encoded_train(run: TrainingRun) -> DataFrame:
    return fe.encode(run.encoding(), run.complete_rows("train"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts over complete training rows with their model index."""
    run = main_run(spark, data_dir)
    return fe.label_vocabulary(run.complete_rows("train"), run.kept_spec).select("churn_label", "rows", "label_index")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every categorical value of complete training rows, ranked by count."""
    run = main_run(spark, data_dir)
    return fe.category_vocabulary(run.complete_rows("train"), run.kept_spec)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot block of every categorical of every complete training row."""
    run = main_run(spark, data_dir)
    return fe.one_hot_blocks(run.encoding(), _encoded_train(run), ["_id", "copy"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled feature vector of every complete training row."""
    run = main_run(spark, data_dir)
    return _encoded_train(run).select("_id", "copy", fe.features_array(fe.RAW_FEATURES).alias("raw_features"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors divided slot-wise by their sample deviation."""
    run = main_run(spark, data_dir)
    return _encoded_train(run).select("_id", "copy", fe.features_array().alias("scaled_features"))


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source feature, category and deviation of every vector slot."""
    return fe.slot_map(spark, main_run(spark, data_dir).encoding())


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled feature table of the run (written as Parquet)."""
    return main_run(spark, data_dir).feature_table()


def feature_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's stored feature table, read back from its own folder."""
    run = main_run(spark, data_dir)
    run.feature_table()
    return spark.read.parquet(f"{run.dir}/features")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, scorable test rows scored by the run's model."""
    return main_run(spark, data_dir).test_scores()


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the saved model before and after loading it in a new session."""
    run = main_run(spark, data_dir)
    before = run.test_scores()
    other = spark.newSession()
    loaded = PipelineModel.load(f"{run.dir}/model")
    rows = TrainingRun(Workspace(other, data_dir), MAIN_RUN, SPEC).scorable_test_rows()
    after = mo.score(loaded, rows, ["_id", "copy"], SPEC).select(
        "_id", "copy", F.col("probability").alias("probability_after")
    )
    joined = before.select("_id", "copy", F.col("probability").alias("probability_before")).join(
        after, ["_id", "copy"], "full_outer"
    )
    return joined.withColumn("same", F.coalesce(F.col("probability_before") == F.col("probability_after"), F.lit(False)))


def boosting_loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss on training and test rows after each boosting round."""
    run = main_run(spark, data_dir)
    trees = run.model().stages[-1]
    train = run.feature_table().select(fe.LABEL_INDEX, array_to_vector(F.col(fe.FEATURES)).alias(fe.FEATURES))
    test = fe.encode(run.encoding(), run.scorable_test_rows()).select(fe.LABEL_INDEX, fe.FEATURES)
    tr = mo.loss_by_round(trees, train)
    te = mo.loss_by_round(trees, test)
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(tr, te))]
    return spark.createDataFrame(rows, "round int, train_loss double, test_loss double")


def top_churn_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k held-out customers with the highest churn probability."""
    scores = main_run(spark, data_dir).test_scores()
    best = scores.groupBy("customer_id").agg(F.max("probability").alias("probability"))
    top = best.orderBy(F.col("probability").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("probability").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every feature-vector slot in the run's boosted trees
    (Spark's split-gain importances, summing to 1), with the slot's source
    feature and category, to explain what drives predicted attrition."""
    run = main_run(spark, data_dir)
    trees = run.model().stages[-1]
    weights = [float(v) for v in trees.featureImportances.toArray()]
    imp = spark.createDataFrame(list(enumerate(weights)), "slot int, importance double")
    return fe.slot_map(spark, run.encoding()).join(imp, "slot").select("slot", "feature", "category", "importance")


def model_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven named metrics plus ROC and PR areas of the run's model on
    its complete test rows."""
    scores = main_run(spark, data_dir).test_scores().select(
        (F.col("churn_label") == SPEC.positive).cast("double").alias("label"),
        (F.col("predicted_label") == SPEC.positive).cast("double").alias("prediction"),
        F.col("probability"),
    )
    named = ev.metrics(ev.confusion(scores))
    areas = ev.ranking_metrics(scores, "label", "probability")
    ranked = areas.select(
        F.inline(
            F.array(
                F.struct(F.lit("areaUnderROC").alias("metric"), F.col("area_under_roc").alias("value")),
                F.struct(F.lit("areaUnderPR").alias("metric"), F.col("area_under_pr").alias("value")),
            )
        )
    )
    return named.unionByName(ranked)


def evaluate_and_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run's gate: challenger against the store's champion."""
    return main_run(spark, data_dir).gate()


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training entry point for the main run."""
    return main_run(spark, data_dir).train_and_promote()


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation report after the main run and a retraining run that is
    gated against the main run's published model."""
    ws = Workspace(spark, data_dir)
    TrainingRun(ws, MAIN_RUN, SPEC).train_and_promote()
    TrainingRun(ws, RETRAIN_RUN, SPEC).train_and_promote()
    return spark.read.parquet(ws.path("evaluation_report")).select(
        "run_id", "test_rows", "challenger_score", "champion_score", "gain", "accepted", "evaluated_at"
    )


def publish_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main run's model as a new version of the store, once the
    gate has accepted it."""
    return main_run(spark, data_dir).publish()


def list_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version object of the model-store listing, with its rank."""
    return list_versions(Workspace(spark, data_dir).table("model_objects"))


def latest_model_version(spark: SparkSession, data_dir: str, pinned: int | None = None) -> DataFrame:
    """The version to score with from the model-store listing."""
    return choose_version(list_model_versions(spark, data_dir), MODEL_NAME, pinned)


def champion(spark: SparkSession, data_dir: str, pinned: int | None = None) -> PipelineModel:
    """The model that :func:`champion_version` chooses."""
    return champion_version(spark, data_dir, pinned)[1]


def champion_version(spark: SparkSession, data_dir: str, pinned: int | None = None) -> tuple[int, PipelineModel]:
    """Version and model of the newest one in the workspace's store, or of
    version ``pinned``, which must exist. In a fresh store the main run trains,
    gates and publishes a model first."""
    ws = Workspace(spark, data_dir)
    store = ModelStore(spark, ws.store_dir)
    if pinned is not None:
        chosen = store.latest(MODEL_NAME, pinned)
        if chosen is None:
            raise ValueError(f"{MODEL_NAME} has no version {pinned}")
        return chosen[0], store.load(chosen[1])
    latest = store.latest(MODEL_NAME)
    if latest is None:
        TrainingRun(ws, MAIN_RUN, SPEC).train_and_promote()
        latest = store.latest(MODEL_NAME)
    if latest is None:
        raise RuntimeError(f"no version of {MODEL_NAME} to score with")
    return latest[0], store.load(latest[1])


# -- DuckDB statements of what the jobs return --------------------------------

from churnkit.plans.preparation import COMPLETE_TRAINING_ROWS_SQL

LABEL_INDEX_SQL = (
    f"SELECT churn_label, count(*)::BIGINT AS rows, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, churn_label) - 1 AS DOUBLE) AS label_index "
    f"FROM ({COMPLETE_TRAINING_ROWS_SQL}) GROUP BY churn_label"
)

_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM ({COMPLETE_TRAINING_ROWS_SQL})" for c in SPEC.categorical
)
CATEGORY_VOCABULARY_SQL = (
    "SELECT feature, value, count(*)::BIGINT AS rows, "
    "CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS category_index "
    f"FROM ({_VALUES}) GROUP BY feature, value"
)

_FEATURE_ORDER = " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS pos" for i, c in enumerate(SPEC.categorical))
_INDICATORS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, row_id FROM t" for c in SPEC.categorical
)
FEATURE_SLOT_MAP_SQL = (
    f"WITH t AS (SELECT *, row_number() OVER () AS row_id FROM ({COMPLETE_TRAINING_ROWS_SQL})), "
    f"n AS (SELECT count(*) AS n_total FROM t), vocab AS ({CATEGORY_VOCABULARY_SQL}), "
    f"fo AS ({_FEATURE_ORDER}), "
    "k AS (SELECT feature, count(*) AS k FROM vocab GROUP BY feature), "
    "cat_slots AS (SELECT v.feature, v.value, v.rows, fo.pos, v.category_index FROM vocab v "
    "JOIN k USING (feature) JOIN fo USING (feature) WHERE v.category_index < k.k - 1), "
    "numbered AS (SELECT feature, value AS category, "
    "CAST(row_number() OVER (ORDER BY pos, category_index) - 1 AS INTEGER) AS slot, "
    "sqrt((rows - rows * rows / n_total) / (n_total - 1)) AS stddev FROM cat_slots, n), "
    "m AS (SELECT count(*) AS m FROM numbered) "
    "SELECT slot, feature, category, stddev FROM numbered "
    "UNION ALL SELECT CAST(m + 0 AS INTEGER), 'tenure_months', NULL, (SELECT stddev_samp(tenure_months) FROM t) FROM m "
    "UNION ALL SELECT CAST(m + 1 AS INTEGER), 'monthly_charges', NULL, (SELECT stddev_samp(monthly_charges) FROM t) FROM m "
    "UNION ALL SELECT CAST(m + 2 AS INTEGER), 'total_charges', NULL, (SELECT stddev_samp(total_charges) FROM t) FROM m"
)

VERSION_KEY_SQL = r"'^models/([^/]+)/([0-9]+)/model\.zip$'"
LIST_MODEL_VERSIONS_SQL = (
    "WITH v AS (SELECT regexp_extract(object_key, " + VERSION_KEY_SQL + ", 1) AS model_name, "
    "TRY_CAST(regexp_extract(object_key, " + VERSION_KEY_SQL + ", 2) AS BIGINT) AS version, object_key, modified_at "
    "FROM model_objects WHERE regexp_matches(object_key, " + VERSION_KEY_SQL + ")) "
    "SELECT model_name, version, object_key, modified_at, "
    "CAST(dense_rank() OVER (PARTITION BY model_name ORDER BY version DESC) AS INTEGER) AS rank FROM v"
)
LATEST_MODEL_VERSION_SQL = (
    f"WITH v AS ({LIST_MODEL_VERSIONS_SQL}) SELECT model_name, version, object_key, "
    "(SELECT count(*) FROM v WHERE model_name = 'attrition_gbt')::BIGINT AS versions FROM v "
    "WHERE model_name = 'attrition_gbt' ORDER BY version DESC, object_key LIMIT 1"
)
