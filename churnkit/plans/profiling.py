"""Profiling jobs over the customer collection.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.text import clean_strings
from churnkit.operators import prepare as pr
from churnkit.operators import profile as pf
from churnkit.plans.workspace import Workspace
from churnkit.sources import collection as co
from churnkit.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
# Percentiles reported for the charge columns.
CHARGE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def raw_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.read_collection(spark, Workspace(spark, data_dir).table_path("subscriber_records"))


def clean_collection(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean documents, all columns or only ``columns`` (plus the id)."""
    return co.clean_documents(raw_collection(spark, data_dir), SPEC, columns)


def labeled_documents(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    cols = None if columns is None else list(columns) + [SPEC.label]
    return co.labeled(clean_collection(spark, data_dir, cols), SPEC)


MODEL_INPUTS = [SPEC.key] + list(SPEC.model_columns)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and null percentage of every column of the clean documents."""
    return pf.missing_report(_present_values(spark, data_dir))


def _present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean documents with every value but the id replaced by true, nulls
    kept: all that counting nulls needs, without moving the values."""
    cleaned = clean_strings(raw_collection(spark, data_dir))
    marks = [F.when(F.col(f"`{c}`").isNotNull(), F.lit(True)).alias(c) for c in cleaned.columns if c != SPEC.doc_id]
    return cleaned.select(SPEC.doc_id, *marks).distinct().select(*[f"`{c}`" for c in cleaned.columns])


def columns_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed identifier/leak columns plus columns over 20% missing."""
    return pf.columns_to_drop(missing_report(spark, data_dir), SPEC)


def drop_unwanted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean documents without the columns ``columns_to_drop`` lists."""
    docs = clean_collection(spark, data_dir)
    return pf.drop_listed_columns(docs, columns_to_drop(spark, data_dir))


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared source fields against the stored columns; fails on a missing one."""
    return pf.raw_schema_check(spark.read.parquet(Workspace(spark, data_dir).table_path("subscriber_records")), SPEC)


def typed_training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 typed model columns of every clean document, bound by name."""
    return co.typed_training_view(clean_collection(spark, data_dir, MODEL_INPUTS), SPEC)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed documents with every model column present and not NaN."""
    return co.complete_cases(typed_training_view(spark, data_dir), SPEC.model_columns)


def label_filter(spark: SparkSession, data_dir: str, label: str = "Yes") -> DataFrame:
    """Clean documents of one class, by exact label."""
    docs = clean_collection(spark, data_dir, [SPEC.key, SPEC.label])
    return pr.label_filter(docs, label, SPEC).select("_id", "customer_id", "churn_label")


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose trimmed label is not exactly Yes or No, written to
    their own table under the profiling folder and read back."""
    ws = Workspace(spark, data_dir)
    path = ws.path("quarantine", "labels")
    pf.label_quarantine(raw_collection(spark, data_dir), SPEC).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def numeric_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.numeric_parse_failures(clean_collection(spark, data_dir, ["total_charges", "monthly_charges"]))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, NaNs, mean, deviation, min and max of the numeric
    features over labeled documents."""
    return pf.numeric_summary(_typed_numbers(spark, data_dir, SPEC.numeric), SPEC.numeric)


def _typed_numbers(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """Only the label and ``columns`` of labeled documents, typed."""
    narrow = dataclasses.replace(SPEC, categorical=(), numeric=tuple(columns))
    docs = labeled_documents(spark, data_dir, columns)
    return docs.select(*co.typed_columns(docs, narrow))


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.churn_rate_by_category(labeled_documents(spark, data_dir, SPEC.categorical), SPEC)


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by 12-month tenure band and contract over labeled
    documents, to see where attrition concentrates."""
    docs = labeled_documents(spark, data_dir, ["tenure_months", "contract"])
    return pf.churn_rate_by_band(docs, "tenure_months", 12, "contract", SPEC)


def charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of monthly and total charges over labeled,
    typed documents."""
    charges = ("monthly_charges", "total_charges")
    return pf.charge_quantiles(_typed_numbers(spark, data_dir, charges), charges, CHARGE_PROBABILITIES)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.duplicate_documents(raw_collection(spark, data_dir), SPEC)


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.late_documents(raw_collection(spark, data_dir), SPEC)


# -- DuckDB statements of what the jobs return --------------------------------
# DuckDB statements over the input tables (registered as views under their
# names) that state what the jobs above return; the tests compare the jobs
# with them.

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_STRING_COLUMNS = [f.name for f in co.COLLECTION_SCHEMA.fields if f.dataType.typeName() == "string"]
_ALL_COLUMNS = [f.name for f in co.COLLECTION_SCHEMA.fields]


def _clean(c: str) -> str:
    return f"nullif(trim({c}, {_WS}), '') AS {c}" if c in _STRING_COLUMNS else c


CLEANED_ROWS_SQL = "SELECT " + ", ".join(_clean(c) for c in _ALL_COLUMNS) + " FROM subscriber_records"
CLEAN_DOCUMENTS_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) QUALIFY row_number() OVER (PARTITION BY _id) = 1"
LABELED_DOCUMENTS_SQL = f"SELECT * FROM ({CLEAN_DOCUMENTS_SQL}) WHERE churn_label IN ('Yes', 'No')"

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_FLOAT_TEXT = (
    f"CASE WHEN regexp_matches(total_charges, {_DECIMAL}) "
    "OR total_charges IN ('NaN', 'Infinity') "
    "THEN TRY_CAST(total_charges AS FLOAT) END"
)
TYPED_COLUMNS_SQL = (
    "churn_label, " + ", ".join(SPEC.categorical) + ", TRY_CAST(tenure_months AS INTEGER) AS tenure_months, "
    f"CAST(monthly_charges AS FLOAT) AS monthly_charges, {_FLOAT_TEXT} AS total_charges"
)
TYPED_TRAINING_VIEW_SQL = f"SELECT _id, customer_id, {TYPED_COLUMNS_SQL} FROM ({CLEAN_DOCUMENTS_SQL})"

MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS total_row, (count(*) - count({c}))::BIGINT AS missing_row, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - count({c})) * 100.0 / count(*) END AS missing_percentage "
    f"FROM ({CLEAN_DOCUMENTS_SQL})"
    for c in _ALL_COLUMNS
)

_FIXED = ", ".join(f"'{c}'" for c in SPEC.fixed_drop)
COLUMNS_TO_DROP_SQL = (
    f"SELECT column_name, CASE WHEN column_name IN ({_FIXED}) THEN 'fixed' ELSE 'missing' END AS reason, "
    f"missing_percentage FROM ({MISSING_REPORT_SQL}) "
    f"WHERE column_name IN ({_FIXED}) OR missing_percentage > 20"
)

COMPLETE_CASES_SQL = (
    f"SELECT * FROM ({TYPED_TRAINING_VIEW_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in SPEC.model_columns)
    + " AND NOT isnan(monthly_charges) AND NOT isnan(total_charges)"
)

LABEL_FILTER_SQL = f"SELECT _id, customer_id, churn_label FROM ({CLEAN_DOCUMENTS_SQL}) WHERE churn_label = 'Yes'"

LABEL_QUARANTINE_SQL = (
    "SELECT _id, customer_id, churn_label FROM subscriber_records "
    f"WHERE trim(churn_label, {_WS}) IS NULL OR trim(churn_label, {_WS}) NOT IN ('Yes', 'No') "
    "QUALIFY row_number() OVER (PARTITION BY _id) = 1"
)

NUMERIC_PARSE_FAILURES_SQL = (
    "SELECT column_name, value, count(*)::BIGINT AS documents FROM ("
    f"SELECT 'total_charges' AS column_name, total_charges AS value FROM ({CLEAN_DOCUMENTS_SQL}) "
    f"WHERE total_charges IS NOT NULL AND NOT regexp_matches(total_charges, {_DECIMAL}) "
    "AND total_charges NOT IN ('NaN', 'Infinity') "
    f"UNION ALL SELECT 'monthly_charges', 'NaN' FROM ({CLEAN_DOCUMENTS_SQL}) WHERE isnan(monthly_charges)"
    ") GROUP BY ALL"
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v))::BIGINT AS present, "
    "count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE isnan(v))::BIGINT AS nans, "
    "avg(v) FILTER (WHERE NOT isnan(v)) AS mean, stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev, "
    "min(v) FILTER (WHERE NOT isnan(v)) AS min, max(v) FILTER (WHERE NOT isnan(v)) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM ({TYPED_TRAINING_VIEW_SQL}) WHERE churn_label IN ('Yes', 'No'))"
    for c in SPEC.numeric
)

CHURN_RATE_BY_CATEGORY_SQL = (
    "SELECT feature, value, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn_label = 'Yes')::BIGINT AS churners, "
    "count(*) FILTER (WHERE churn_label = 'Yes') / count(*) AS churn_rate FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value, churn_label FROM ({LABELED_DOCUMENTS_SQL})" for c in SPEC.categorical
    )
    + ") GROUP BY feature, value"
)

_CONTENT = ", ".join(c for c in _ALL_COLUMNS if c not in ("_id", "written_at"))
DUPLICATE_DOCUMENTS_SQL = (
    "SELECT customer_id, count(*)::BIGINT AS rows, count(DISTINCT _id)::BIGINT AS documents, "
    "(count(*) - count(DISTINCT _id))::BIGINT AS repeated_rows, max(written_at) AS latest_written_at, "
    f"count(DISTINCT ({_CONTENT})) > 1 AS varies "
    "FROM subscriber_records WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"
)

DROP_UNWANTED_COLUMNS_SQL = (
    "SELECT " + ", ".join(c for c in _ALL_COLUMNS if c not in SPEC.fixed_drop) + f" FROM ({CLEAN_DOCUMENTS_SQL})"
)

CHURN_BY_TENURE_BAND_SQL = (
    "SELECT CAST(floor(tenure_months / 12) * 12 AS BIGINT) AS band_start, contract, count(*)::BIGINT AS customers, "
    "count(*) FILTER (WHERE churn_label = 'Yes')::BIGINT AS churners, "
    "count(*) FILTER (WHERE churn_label = 'Yes') / count(*) AS churn_rate "
    f"FROM ({LABELED_DOCUMENTS_SQL}) GROUP BY ALL"
)
