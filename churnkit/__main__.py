"""Command line: ``python -m churnkit <job> <data_dir> [--run-id ID]``.

Jobs: ``train`` (ingest, prepare, encode, train, gate and publish),
``score`` (score pending inbox files with the newest model) and ``profile``
(missing values and the columns training drops). The Spark session comes
from the environment (``spark-submit`` settings or a local session).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from churnkit.plans import profiling
from churnkit.plans.scoring import scoring_run
from churnkit.plans.training import TrainingRun
from churnkit.plans.workspace import Workspace


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="churnkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["train", "score", "profile"])
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--run-id", default="main", help="run id; rerunning an id resumes it")
    parser.add_argument("--collection", help="train: path of the customer collection, if it is not the table in data_dir")
    parser.add_argument("--format", default="parquet", help="train: Spark format of the collection")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="train: option of that format")
    parser.add_argument("--model-version", type=int, help="score: use this version instead of the newest")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"churnkit-{args.job}").getOrCreate()
    ws = Workspace(spark, args.data_dir)
    if args.job == "train":
        source = None
        if args.collection or args.format != "parquet" or args.option:
            path = args.collection or (ws.table_path("subscriber_records") if args.format == "parquet" else None)
            source = {"path": path, "fmt": args.format, "options": dict(o.split("=", 1) for o in args.option)}
        TrainingRun(ws, args.run_id, source=source).train_and_promote().show(truncate=False)
    elif args.job == "score":
        run = scoring_run(spark, args.data_dir, args.run_id, args.model_version)
        run.run()
        run.store.predictions(args.run_id).orderBy("file_name", "line_no").show(10)
    else:
        profiling.missing_report(spark, args.data_dir).show(50, truncate=False)
        profiling.columns_to_drop(spark, args.data_dir).show(50, truncate=False)


if __name__ == "__main__":
    main()
