"""Properties checked against brute-force versions on small rows built here
(all values made up for the tests) and on the sf0.01 tables."""

import csv
import io
import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnkit.functions.csvtext import csv_fields
from churnkit.operators import prepare as pr
from churnkit.operators import profile as pf
from churnkit.plans import profiling, scoring

_CELL = st.text(alphabet=st.sampled_from(list('ab ,"é;\t')), max_size=6)


def _render(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_CELL, min_size=1, max_size=5), min_size=1, max_size=8))
def test_csv_fields_match_python_csv(spark, rows):
    lines = [_render(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line])) if line else []
        assert got[i] == want, line


def test_csv_fields_drop_trailing_cr(spark):
    df = spark.createDataFrame([('a,"b,c",d\r',)], "line string")
    assert df.select(csv_fields(F.col("line"))).first()[0] == ["a", "b,c", "d"]


def test_keyed_split_is_disjoint_and_partition_independent(spark, sf01):
    docs = profiling.clean_collection(spark, sf01).where("customer_id IS NOT NULL")
    a = pr.split_keyed(docs).select("_id", "split")
    b = pr.split_keyed(docs.repartition(13, "written_at")).select("_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    both = pr.split_keyed(docs).groupBy("customer_id").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert both.count() == 0


def test_oversampling_leaves_stayers_untouched(spark, sf01):
    docs = profiling.clean_collection(spark, sf01)
    rb = pr.rebalance_keyed(docs)
    stayers = docs.where("churn_label = 'No' AND customer_id IS NOT NULL").select("_id")
    assert rb.where("churn_label = 'No'").select("_id").exceptAll(stayers).count() == 0
    assert stayers.exceptAll(rb.where("churn_label = 'No'").select("_id")).count() == 0
    per_customer = pr.oversample_keyed(docs.where("churn_label = 'Yes' AND customer_id IS NOT NULL"))
    k = per_customer.groupBy("_id", "customer_id").agg(F.max("copy").alias("k"))
    assert k.groupBy("customer_id").agg(F.countDistinct("k").alias("n")).where("n > 1").count() == 0


def test_late_documents_match_brute_force(spark):
    random.seed(7)
    start = datetime(2026, 1, 1)
    rows = []
    t = start
    for i in range(300):
        t = t + timedelta(hours=random.randint(1, 10))
        w = t - timedelta(days=random.choice([0, 0, 0, 2, 3])) if i % 7 == 3 else t
        rows.append((f"d{i % 280}", f"c{i}", w))
    df = spark.createDataFrame(rows, "_id string, customer_id string, written_at timestamp").coalesce(1)
    path = f"{spark.conf.get('spark.churnkit.workspace')}/late_check"
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    got = {r["_id"]: r["lag_hours"] for r in pf.late_documents(stored, block_rows=17).collect()}
    ordered = [(r["_id"], r["written_at"]) for r in stored.select("_id", "written_at", "_metadata.row_index").orderBy("row_index").collect()]
    want, seen, lead = {}, set(), None
    for _id, w in ordered:
        if _id not in seen:
            seen.add(_id)
            if lead is not None and (lead - w).total_seconds() > 86400:
                want[_id] = (lead - w).total_seconds() / 3600
        lead = w if lead is None else max(lead, w)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_charge_quantiles_rank_bounds(spark, sf01):
    q = profiling.charge_quantiles(spark, sf01).collect()
    typed = profiling.typed_training_view(spark, sf01).where("churn_label IN ('Yes','No')")
    for feature in ("monthly_charges", "total_charges"):
        vals = sorted(
            r[0] for r in typed.select(F.col(feature).cast("double")).collect() if r[0] is not None and r[0] == r[0]
        )
        n = len(vals)
        prev = None
        for r in sorted((r for r in q if r["feature"] == feature), key=lambda r: r["p"]):
            assert r["values"] == n
            ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
            assert ranks and min(abs(k - r["p"] * n) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.001 * n + 1
            assert prev is None or r["value"] >= prev
            prev = r["value"]


def test_distinct_customers_within_tolerance(spark, sf01):
    recs = scoring.typed_scoring_rows(spark, sf01)
    exact = {
        r["file_name"]: r["n"]
        for r in recs.rollup("file_name").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    got = {r["file_name"]: r["customers"] for r in scoring.distinct_customers_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n + 0.5
        close += abs(got[k] - n) <= 0.05 * n + 0.5
    assert close >= 0.95 * len(exact)


def test_duplicate_documents_varies_brute_force(spark, sf01):
    raw = profiling.raw_collection(spark, sf01)
    got = {r["customer_id"]: r["varies"] for r in pf.duplicate_documents(raw).collect()}
    content = [c for c in raw.columns if c not in ("_id", "written_at")]
    rows = raw.where("customer_id IS NOT NULL").select("customer_id", *content).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["customer_id"], []).append(tuple("NaN" if isinstance(v, float) and v != v else v for v in r))
    want = {k: len(set(v)) > 1 for k, v in groups.items() if len(v) > 1}
    assert got == want
