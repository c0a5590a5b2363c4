"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import logging
import tempfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("churnkit")

# Largest number of rows a side of a join may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
ADAPTIVE = "spark.sql.adaptive.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and must be set. Only a
    local-mode session without it gets a fresh temporary folder, so that tests
    and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="churnkit-")
    sc.setCheckpointDir(path)
    return path


def keep_methods_compilable(spark: SparkSession) -> None:
    """Have Spark run wide plans in several small Java methods.

    The JVM never compiles methods of more than 8,000 bytes of bytecode, and
    interprets them for every row. One pass over some twenty text columns makes
    such methods. A limit that the session's owner has set stays.
    """
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, "8000")


@contextmanager
def plans_fixed(spark: SparkSession):
    """Have Spark plan queries without adaptive execution for a while.

    An adaptive plan runs its shuffles as soon as it is asked for its number of
    partitions, which Spark's estimators log, and again to read the rows.
    """
    before = spark.conf.get(ADAPTIVE, None)
    spark.conf.set(ADAPTIVE, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(ADAPTIVE)
        else:
            spark.conf.set(ADAPTIVE, before)


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size ``rows`` is within
    ``limit``; otherwise leave it to a shuffle join, where adaptive execution
    splits skewed partitions of the other side."""
    if rows <= limit:
        return F.broadcast(df)
    log.info("join side has %d rows, above the broadcast limit %d", rows, limit)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def files_signature(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file under ``paths`` is added, removed
    or rewritten: from every file's path, size and modification time, which
    Spark lists without reading the files."""
    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        row = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
            F.count("h"), F.coalesce(F.bit_xor("h"), F.lit(0))
        ).first()
        parts.append(f"{row[0]}:{row[1]}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
