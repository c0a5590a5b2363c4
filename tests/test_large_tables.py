"""Laws that keep single tasks small when the tables are large."""

from pyspark.sql import functions as F

from churnkit.operators import model as mo
from churnkit.operators import profile
from churnkit.operators.merge import KeyedTable
from churnkit.plans import retraining
from churnkit.plans.workspace import Workspace
from churnkit.session import METHOD_LIMIT
from churnkit.sources import csvfiles


def test_csv_is_compressed(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id"), F.lit('one\n"two", three').alias("text"))
    csvfiles.write_csv(rows, f"file://{tmp_path}/csv")
    assert sum(f.stat().st_size for f in (tmp_path / "csv").glob("part-*")) < 15_000
    assert sorted(map(tuple, csvfiles.read_csv_by_name(spark, f"file://{tmp_path}/csv", rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csvfiles, "ROWS_PER_FILE", 10)
    csvfiles.write_csv(spark.range(35).coalesce(1), f"file://{tmp_path}/csv")
    assert len(list((tmp_path / "csv").glob("part-*"))) == 4
    assert csvfiles.read_csv_by_name(spark, f"file://{tmp_path}/csv", spark.range(1).schema).count() == 35


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(mo, "ROWS_PER_TASK", 50)
    sizes = [r["count"] for r in mo.spread(spark.range(1000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 20 and max(sizes) <= 60


def test_training_rows_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(mo, "ROWS_PER_TASK", 10)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def counted(value):
        seen.add(1)
        return [float(value), 1.0]

    before = spark.conf.get("spark.sql.adaptive.enabled")
    rows = spark.range(400).select((F.col("id") % 2).cast("double").alias("label_index"), counted("id").alias("features"))
    mo.train_trees(rows, max_depth=2, rounds=2)
    assert seen.value == 400 and spark.conf.get("spark.sql.adaptive.enabled") == before


def test_copies_are_removed_without_carrying_unused_values(spark):
    docs = spark.createDataFrame(
        [("a", "x", 1.5, "p"), ("a", "x", 1.5, "p"), ("a", "x", 2.5, "p"), ("b", None, None, "q"), ("b", None, None, None)],
        "_id string, contract string, latitude double, city string",
    )
    distinct = profile.distinct_for_report(docs, ("_id", "contract"))
    assert dict(distinct.dtypes) == {"_id": "string", "contract": "string", "latitude": "boolean", "city": "boolean"}
    assert profile.missing_report(distinct).collect() == profile.missing_report(docs.distinct()).collect()
    assert sorted(r["_id"] for r in distinct.collect()) == ["a", "a", "b", "b"]


def test_every_deep_tree_is_followed_by_a_checkpoint(spark):
    table = spark.createDataFrame([(float(i % 2), [float(i), 1.0]) for i in range(40)], "label_index double, features array<double>")
    deep, shallow = (mo.train_trees(table, max_depth=depth, rounds=2) for depth in (6, 2))
    assert deep.getOrDefault("checkpointInterval") == 1 and shallow.getOrDefault("checkpointInterval") == 10


def test_fits_side_by_side_share_the_cores(spark):
    """More partitions than cores only add tasks that each send statistics."""
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 40 * cores)
    assert mo.spread(rows).rdd.getNumPartitions() == cores
    assert mo.spread(rows, fits=cores).rdd.getNumPartitions() == 1 and mo.spread(rows, fits=cores).count() == 1000


def test_dates_are_not_broadcast(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "_id string, n int")
    dates = spark.createDataFrame([("a", "2026-02-01"), ("c", "2026-03-01")], "_id string, written_at string")
    joined = retraining.with_dates(rows, dates, "_id")
    assert [tuple(r) for r in joined.collect()] == [("a", 1, "2026-02-01")]
    assert "Broadcast" not in joined._jdf.queryExecution().toString()


def test_wide_plans_run_in_methods_that_the_jvm_compiles(spark, tmp_path):
    before = spark.conf.get(METHOD_LIMIT, None)
    try:
        spark.conf.unset(METHOD_LIMIT)
        Workspace(spark, str(tmp_path))
        assert int(spark.conf.get(METHOD_LIMIT)) == 8000
        spark.conf.set(METHOD_LIMIT, "9000")
        Workspace(spark, str(tmp_path))
        assert int(spark.conf.get(METHOD_LIMIT)) == 9000
    finally:
        spark.conf.set(METHOD_LIMIT, before or "8000")


def test_a_merge_computes_its_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        seen.add(1)
        return value

    table = KeyedTable(spark, f"{tmp_path}/table", "id", lambda rows: rows.select("id", counted("value").alias("value")))
    merged = table.merge(spark.range(100).withColumn("value", F.col("id") * 2), "first")
    assert {r["id"]: r["value"] for r in merged.collect()} == {i: 2 * i for i in range(100)} and seen.value == 100
