"""Preparation jobs: snapshot, keyed oversampling and split, the prepared
splits and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import prepare as pr
from churnkit.operators import profile as pf
from churnkit.plans.profiling import SPEC, clean_collection
from churnkit.plans.training import TrainingRun
from churnkit.plans.workspace import Workspace
from churnkit.session import path_exists
from churnkit.sources.documents import parse_documents

# Run id of the training run that query jobs share.
MAIN_RUN = "main"


def main_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    return TrainingRun(Workspace(spark, data_dir), MAIN_RUN, SPEC)


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection landed as a per-run CSV snapshot, strings trimmed and
    blanks null, read back with the declared types."""
    return main_run(spark, data_dir).snapshot()


def ingest_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection from its raw JSON documents, typed and stored under the
    main run. Broken documents are kept apart, see :func:`broken_documents`."""
    return _stored_documents(spark, data_dir)[1].where("quality = 'good'").drop("quality", "document")


def broken_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_id`` and text of the documents that are no JSON object or have
    no ``_id``."""
    return _stored_documents(spark, data_dir)[1].where("quality = 'broken'").select("export_id", "document")


def documents_run(spark: SparkSession, data_dir: str, run_id: str = "documents") -> TrainingRun:
    """A training run that starts from the JSON documents."""
    path, _ = _stored_documents(spark, data_dir)
    return TrainingRun(Workspace(spark, data_dir), run_id, SPEC, source={"path": f"{path}/quality=good"})


def _stored_documents(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """All documents, parsed once and written apart by whether they are
    broken; only broken ones keep their text."""
    ws = Workspace(spark, data_dir)
    path = f"{ws.run_dir(MAIN_RUN, ws.signature('collection_export'))}/documents"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        broken = F.col(SPEC.doc_id).isNull()
        parsed = parse_documents(ws.table("collection_export")).withColumns(
            {"document": F.when(broken, F.col("document")), "quality": F.when(broken, "broken").otherwise("good")}
        )
        parsed.write.mode("overwrite").partitionBy("quality").parquet(path)
    return path, spark.read.parquet(path)


def oversample_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churner repeated a keyed Poisson(2.5) number of times."""
    docs = clean_collection(spark, data_dir, [SPEC.key, SPEC.label]).where(F.col("customer_id").isNotNull())
    return pr.oversample_keyed(pr.label_filter(docs, SPEC.positive, SPEC), SPEC).select("_id", "copy", "customer_id")


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stayers once, churners replaced by their keyed oversample."""
    return pr.rebalance_keyed(clean_collection(spark, data_dir, [SPEC.key, SPEC.label]), SPEC).select(
        "_id", F.col("copy").cast("int"), "customer_id", "churn_label"
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 assignment of every keyed document to train or test."""
    docs = clean_collection(spark, data_dir, [SPEC.key]).where(F.col("customer_id").isNotNull())
    return pr.split_keyed(docs, SPEC).select("_id", "customer_id", "split")


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalanced, pruned and split rows, as written under the run folder."""
    return main_run(spark, data_dir).prepared()


def seeded_oversample_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original seeded row sampling and row split (partition dependent).
    The sample is written once, so that both sides split the same rows."""
    docs = clean_collection(spark, data_dir, [SPEC.key, SPEC.label])
    path = Workspace(spark, data_dir).path("seeded_sample")
    pr.seeded_row_sample(docs, SPEC).write.mode("overwrite").parquet(path)
    return pr.seeded_row_split(spark.read.parquet(path), SPEC).select("_id", "customer_id", "churn_label", "split")


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and customers per split and how many customers or documents
    appear on both sides."""
    rows = prepare_training_data(spark, data_dir)
    is_train = (F.col("split") == "train").cast("int")
    is_test = (F.col("split") == "test").cast("int")
    # Per customer and per document: on which sides they appear. Each is a
    # grouped aggregate with partial aggregation; the final sums are global.
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_train).alias("train_n"), F.max(is_train).alias("in_train"),
        F.max(is_test).alias("in_test"),
    )
    per_document = rows.groupBy("_id").agg(F.max(is_train).alias("in_train"), F.max(is_test).alias("in_test"))
    customers_part = per_customer.select(
        F.col("train_n").alias("train_rows"), (F.col("n") - F.col("train_n")).alias("test_rows"),
        F.when(F.col("customer_id").isNotNull(), F.col("in_train")).alias("train_customers"),
        F.when(F.col("customer_id").isNotNull(), F.col("in_test")).alias("test_customers"),
        F.when(F.col("customer_id").isNotNull(), F.col("in_train") * F.col("in_test")).alias("shared_customers"),
        F.lit(0).alias("shared_documents"),
    )
    documents_part = per_document.select(
        *[F.lit(0).alias(c) for c in ("train_rows", "test_rows", "train_customers", "test_customers", "shared_customers")],
        (F.col("in_train") * F.col("in_test")).alias("shared_documents"),
    )
    both = customers_part.unionByName(documents_part)
    return both.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("train_rows", "test_rows", "train_customers", "test_customers", "shared_customers", "shared_documents")
        ]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts, shares and the truncated ratio before and after
    rebalancing."""
    before = pf.class_counts(clean_collection(spark, data_dir, [SPEC.label]), "before", SPEC, other_as_null=True)
    after = pf.class_counts(prepare_training_data(spark, data_dir), "after", SPEC)
    return before.unionByName(after)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the customer data at each preparation stage."""
    ws = Workspace(spark, data_dir)
    raw = spark.read.parquet(ws.table_path("subscriber_records"))
    docs = clean_collection(spark, data_dir, [SPEC.label])
    width = len(raw.columns)
    run = main_run(spark, data_dir)
    prepared = run.prepared()
    kept = 1 + len(run.kept_features)
    stages = [
        raw.agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("rows"), F.lit(width).alias("columns")),
        docs.agg(F.lit("documents").alias("stage"), F.count(F.lit(1)).alias("rows"), F.lit(width).alias("columns")),
        docs.where(F.col("churn_label").isin(SPEC.positive, SPEC.negative)).agg(
            F.lit("labeled").alias("stage"), F.count(F.lit(1)).alias("rows"), F.lit(width).alias("columns")
        ),
        prepared.agg(
            F.lit("rebalanced").alias("stage"), F.count(F.lit(1)).alias("rows"), F.lit(kept).alias("columns")
        ),
    ]
    by_split = prepared.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    splits = spark.createDataFrame([("train",), ("test",)], "stage string").join(
        by_split.withColumnRenamed("split", "stage"), "stage", "left"
    ).select("stage", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(kept).alias("columns"))
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out.unionByName(splits).select("stage", F.col("rows").cast("bigint"), F.col("columns").cast("int"))


# -- DuckDB statements of what the jobs return --------------------------------

from churnkit.plans.profiling import CLEAN_DOCUMENTS_SQL, TYPED_COLUMNS_SQL


def _u_sql(prefix: str) -> str:
    return f"CAST('0x' || substr(md5('{prefix}' || customer_id), 1, 8) AS BIGINT)"


# Poisson(2.5) CDF thresholds, computed in SQL from the probability terms.
_POISSON_CTE = (
    "pois AS (SELECT sum(exp(-2.5) * pow(2.5, j) / CAST(factorial(CAST(j AS INTEGER)) AS DOUBLE)) "
    "OVER (ORDER BY j) AS cdf FROM range(0, 30) t(j))"
)
_KEYED_DOCS_CTE = f"kd AS (SELECT * FROM ({CLEAN_DOCUMENTS_SQL}) WHERE customer_id IS NOT NULL)"
_COPIES_CTE = (
    "churn_k AS (SELECT kd.*, (SELECT count(*) FROM pois WHERE cdf <= "
    f"{_u_sql('10:')} / 4294967296.0) AS k FROM kd WHERE churn_label = 'Yes')"
)
_OVERSAMPLED_CTE = "os AS (SELECT churn_k.*, CAST(c.copy AS INTEGER) AS copy FROM churn_k, range(1, k + 1) c(copy))"
_REBALANCED_CTE = (
    "rb AS (SELECT kd.*, 1 AS copy FROM kd WHERE churn_label = 'No' UNION ALL BY NAME "
    "SELECT * EXCLUDE (k) FROM os)"
)
_PREP_WITH = f"WITH {_POISSON_CTE}, {_KEYED_DOCS_CTE}, {_COPIES_CTE}, {_OVERSAMPLED_CTE}, {_REBALANCED_CTE}"

OVERSAMPLE_CHURNERS_SQL = f"{_PREP_WITH} SELECT _id, copy, customer_id FROM os"
REBALANCE_CLASSES_SQL = f"{_PREP_WITH} SELECT _id, copy, customer_id, churn_label FROM rb"
SPLIT_TRAIN_TEST_SQL = (
    f"WITH {_KEYED_DOCS_CTE} SELECT _id, customer_id, "
    f"CASE WHEN {_u_sql('1025:')} < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split FROM kd"
)
PREPARED_ROWS_SQL = (
    f"{_PREP_WITH} SELECT _id, copy, customer_id, "
    f"CASE WHEN {_u_sql('1025:')} < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split, "
    f"{TYPED_COLUMNS_SQL} FROM rb"
)
PREPARE_TRAINING_DATA_SQL = PREPARED_ROWS_SQL

SPLIT_LEAKAGE_CHECK_SQL = (
    f"WITH p AS ({PREPARED_ROWS_SQL}) SELECT "
    "count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows, "
    "count(*) FILTER (WHERE split = 'test')::BIGINT AS test_rows, "
    "count(DISTINCT customer_id) FILTER (WHERE split = 'train')::BIGINT AS train_customers, "
    "count(DISTINCT customer_id) FILTER (WHERE split = 'test')::BIGINT AS test_customers, "
    "(SELECT count(*) FROM (SELECT customer_id FROM p GROUP BY 1 HAVING count(DISTINCT split) > 1))::BIGINT "
    "AS shared_customers, "
    "(SELECT count(*) FROM (SELECT _id FROM p GROUP BY 1 HAVING count(DISTINCT split) > 1))::BIGINT "
    "AS shared_documents FROM p"
)

CLASS_BALANCE_SQL = (
    f"WITH p AS ({PREPARED_ROWS_SQL}), "
    f"b AS (SELECT CASE WHEN churn_label IN ('Yes', 'No') THEN churn_label END AS label FROM ({CLEAN_DOCUMENTS_SQL})), "
    "c AS (SELECT 'before' AS stage, label, count(*) AS rows FROM b GROUP BY ALL "
    "UNION ALL SELECT 'after', churn_label, count(*) FROM p GROUP BY ALL), "
    "t AS (SELECT stage, sum(rows) AS total, sum(rows) FILTER (WHERE label = 'Yes') AS pos, "
    "sum(rows) FILTER (WHERE label = 'No') AS neg FROM c GROUP BY stage) "
    "SELECT c.stage, c.label, c.rows::BIGINT AS rows, c.rows / t.total AS share, "
    "CASE WHEN pos > 0 AND neg > 0 THEN floor(greatest(pos, neg) / least(pos, neg))::BIGINT END AS ratio "
    "FROM c JOIN t USING (stage)"
)

TABLE_SHAPE_SQL = (
    f"WITH p AS ({PREPARED_ROWS_SQL}), d AS ({CLEAN_DOCUMENTS_SQL}) "
    "SELECT 'raw' AS stage, (SELECT count(*) FROM subscriber_records)::BIGINT AS rows, 35 AS columns "
    "UNION ALL SELECT 'documents', (SELECT count(*) FROM d), 35 "
    "UNION ALL SELECT 'labeled', (SELECT count(*) FROM d WHERE churn_label IN ('Yes', 'No')), 35 "
    "UNION ALL SELECT 'rebalanced', (SELECT count(*) FROM p), 20 "
    "UNION ALL SELECT 'train', (SELECT count(*) FROM p WHERE split = 'train'), 20 "
    "UNION ALL SELECT 'test', (SELECT count(*) FROM p WHERE split = 'test'), 20"
)

COMPLETE_TRAINING_ROWS_SQL = (
    f"SELECT * FROM ({PREPARED_ROWS_SQL}) WHERE split = 'train' AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in SPEC.model_columns)
    + " AND NOT isnan(monthly_charges) AND NOT isnan(total_charges)"
)

from churnkit.plans.profiling import CLEANED_ROWS_SQL

INGEST_SNAPSHOT_SQL = CLEANED_ROWS_SQL
