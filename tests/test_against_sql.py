"""Jobs compared with DuckDB statements of what they return, at sf0.01."""

import pytest

from churnkit.plans import customers, modeling, preparation, profiling
from tests.conftest import as_bag, duck

CASES = {
    "missing_report": (profiling.missing_report, profiling.MISSING_REPORT_SQL),
    "columns_to_drop": (profiling.columns_to_drop, profiling.COLUMNS_TO_DROP_SQL),
    "typed_training_view": (profiling.typed_training_view, profiling.TYPED_TRAINING_VIEW_SQL),
    "complete_cases": (profiling.complete_cases, profiling.COMPLETE_CASES_SQL),
    "label_filter": (profiling.label_filter, profiling.LABEL_FILTER_SQL),
    "label_quarantine": (profiling.label_quarantine, profiling.LABEL_QUARANTINE_SQL),
    "numeric_parse_failures": (profiling.numeric_parse_failures, profiling.NUMERIC_PARSE_FAILURES_SQL),
    "numeric_summary": (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    "churn_rate_by_category": (profiling.churn_rate_by_category, profiling.CHURN_RATE_BY_CATEGORY_SQL),
    "churn_by_tenure_band": (profiling.churn_by_tenure_band, profiling.CHURN_BY_TENURE_BAND_SQL),
    "duplicate_documents": (profiling.duplicate_documents, profiling.DUPLICATE_DOCUMENTS_SQL),
    "drop_unwanted_columns": (profiling.drop_unwanted_columns, profiling.DROP_UNWANTED_COLUMNS_SQL),
    "ingest_snapshot": (preparation.ingest_snapshot, preparation.INGEST_SNAPSHOT_SQL),
    "oversample_churners": (preparation.oversample_churners, preparation.OVERSAMPLE_CHURNERS_SQL),
    "rebalance_classes": (preparation.rebalance_classes, preparation.REBALANCE_CLASSES_SQL),
    "split_train_test": (preparation.split_train_test, preparation.SPLIT_TRAIN_TEST_SQL),
    "prepare_training_data": (preparation.prepare_training_data, preparation.PREPARE_TRAINING_DATA_SQL),
    "split_leakage_check": (preparation.split_leakage_check, preparation.SPLIT_LEAKAGE_CHECK_SQL),
    "class_balance": (preparation.class_balance, preparation.CLASS_BALANCE_SQL),
    "table_shape": (preparation.table_shape, preparation.TABLE_SHAPE_SQL),
    "label_index": (modeling.label_index, modeling.LABEL_INDEX_SQL),
    "category_vocabulary": (modeling.category_vocabulary, modeling.CATEGORY_VOCABULARY_SQL),
    "feature_slot_map": (modeling.feature_slot_map, modeling.FEATURE_SLOT_MAP_SQL),
    "list_model_versions": (modeling.list_model_versions, modeling.LIST_MODEL_VERSIONS_SQL),
    "latest_model_version": (modeling.latest_model_version, modeling.LATEST_MODEL_VERSION_SQL),
    "merge_customer_snapshot": (customers.merge_customer_snapshot, customers.MERGE_CUSTOMER_SNAPSHOT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf01, name):
    job, sql = CASES[name]
    got = job(spark, sf01)
    con = duck(sf01)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got.columns == want_cols
    assert as_bag(got.collect()) == as_bag(want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same statements on the small tables with nulls, repeated rows and
    repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    job, sql = CASES[name]
    got = job(spark, odd)
    rel = duck(odd).execute(sql)
    assert got.columns == [d[0] for d in rel.description]
    assert as_bag(got.collect()) == as_bag(rel.fetchall())
