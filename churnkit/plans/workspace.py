"""Where jobs read their inputs and keep their outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import files_signature, keep_methods_compilable, path_exists, shared_dir

MODEL_NAME = "attrition_gbt"

# Input tables of the attrition workload, by name.
TABLES = ("subscriber_records", "inbox_files", "inbox_lines", "model_objects")


class Workspace:
    """Input tables in ``data_dir`` and a work folder for their outputs.

    Every data folder has a work folder of its own under
    ``spark.churnkit.workspace``, if that is set, or else under the session's
    shared folder. It holds what must last from run to run: published models,
    the input ledger, reports and the customer table. Stages of a run are kept
    apart by the state of the input files, see :meth:`signature`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        keep_methods_compilable(spark)
        self.data_dir = data_dir.rstrip("/")
        base = spark.conf.get("spark.churnkit.workspace", None) or f"{shared_dir(spark)}/churnkit"
        tag = hashlib.sha1(self.data_dir.encode()).hexdigest()[:16]
        self.root = f"{base.rstrip('/')}/{tag}"

    def signature(self, *tables: str) -> str:
        """Identifies the present files of the named input tables. Stored
        results carry it in their path, so other input never meets them."""
        return files_signature(self.spark, *map(self.table_path, tables))

    def table_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def run_dir(self, run_id: str, signature: str) -> str:
        return f"{self.root}/runs/{run_id}/{signature}"

    @property
    def store_dir(self) -> str:
        return f"{self.root}/store"

    def table_files(self, name: str) -> str:
        """All files of a table that grows: single files named after it, or
        folders of part files."""
        return f"{self.data_dir}/{name}*.parquet"

    def lasting_folder(self, name: str, table: str) -> str:
        """A folder for what is built up from run to run out of new files.

        Streams read each file once, and merged rows stay. Neither notices that
        a file was rewritten. So the table's files are listed each time, and
        once one that an earlier run may have read has changed or gone, what is
        built from them begins anew in another folder.
        """
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.table_files(table))
        present = listing.select("path", "length", "modificationTime")
        generation = 1
        while True:
            folder = self.path("lasting", f"{name}-{generation}")
            known = f"{folder}/files"
            if not path_exists(self.spark, f"{known}/_SUCCESS") or self.spark.read.parquet(known).exceptAll(present).isEmpty():
                present.write.mode("overwrite").parquet(known)
                return folder
            generation += 1

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
