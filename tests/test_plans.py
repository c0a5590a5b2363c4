"""Physical plans: no Python evaluation anywhere, pruned and single scans
where the job needs only that."""

import pytest

from churnkit.plans import customers, modeling, preparation, profiling, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "missing_report": profiling.missing_report,
    "duplicate_documents": profiling.duplicate_documents,
    "late_documents": profiling.late_documents,
    "rebalance_classes": preparation.rebalance_classes,
    "merge_customer_snapshot": customers.merge_customer_snapshot,
    "input_manifest": scoring.input_manifest,
    "typed_scoring_rows": scoring.typed_scoring_rows,
    "train_churn_model": modeling.train_churn_model,
    "encode_scoring_batch": scoring.encode_scoring_batch,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf01, name):
    plan = _plan(JOBS[name](spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_missing_report_scans_once(spark, sf01):
    plan = _plan(profiling.missing_report(spark, sf01))
    assert plan.count("FileScan parquet") == 1


def test_label_filter_reads_three_columns(spark, sf01):
    plan = _plan(profiling.label_filter(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[_id#" in scan and "customer_id#" in scan and "churn_label#" in scan
    assert "gender#" not in scan and "churn_reason#" not in scan
