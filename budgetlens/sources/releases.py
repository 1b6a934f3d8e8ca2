"""Stored tables that readers always see whole, whatever happens to their writers.

Files are written into a folder of their own and are never changed or replaced.  A release is
one small file that names the folder of every partition of every table; it appears in one step,
after all files it names.  So a writer that breaks off leaves the newest release as it was, a
rerun starts from there, and several tables change together.  Each store has one writer at a
time.  Files that no release needs any more can be deleted by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RELEASE = "TableName string, Leaf string, Folder string"


class Releases:
    """The tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self) -> tuple[int, dict[tuple[str, str], str]]:
        """Number of the newest release (0 if there is none), and the folder of every partition in it.

        Partitions are bounded by days and buckets, not by rows, so the driver may hold their names.
        """
        try:
            files = self.spark.read.schema(RELEASE).parquet(f"{self.root}/releases").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        if not files:
            return 0, {}
        number, newest = max((int(file.rsplit("/number=")[-1].split("/")[0]), file) for file in files)
        return number, {(r[0], r[1]): r[2] for r in self.spark.read.schema(RELEASE).parquet(newest).collect()}

    def _read(self, name: str, schema: StructType | str, leaves: dict[str, str]) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not leaves:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/files/write={folder}/table={name}/{leaf}" for leaf, folder in leaves.items()]
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/files").parquet(*paths)
                .select(*schema.names))

    def stage(self, tables: dict[str, DataFrame], keys: list[str]) -> str:
        """Write ``tables`` partitioned by ``keys``; returns the folder, which no reader sees yet."""
        folder = uuid.uuid4().hex
        for name, df in tables.items():
            (df.hint("rebalance", *keys).write.partitionBy(*keys)
             .parquet(f"{self.root}/files/write={folder}/table={name}"))
        return folder

    def _leaves(self, folder: str, name: str) -> set[str]:
        path = f"/write={folder}/table={name}/"
        files = self.spark.read.schema("x int").parquet(f"{self.root}/files{path}").inputFiles()
        return {unquote(file).split(path)[1].rpartition("/")[0] for file in files}

    def staged(self, folder: str, name: str, schema: StructType | str) -> DataFrame:
        """What ``stage`` wrote, for checks before it is released."""
        return self._read(name, schema, dict.fromkeys(self._leaves(folder, name), folder))

    def release(self, folder: str, names: Iterable[str], without: Iterable[tuple[str, str]] = ()) -> None:
        """Let readers see a staged folder: its partitions replace those of the same tables and keys.

        Partitions in ``without`` (table, ``key=value/...``) go unless the folder has them anew.
        """
        number, leaves = self._newest()
        for gone in without:
            leaves.pop(gone, None)
        leaves |= {(name, leaf): folder for name in names for leaf in self._leaves(folder, name)}
        rows = self.spark.createDataFrame([(*leaf, at) for leaf, at in sorted(leaves.items())], RELEASE)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/releases/number={number + 1}")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """The rows of a table in the newest release; none if it was never released."""
        return self._read(name, schema, {leaf: at for (table, leaf), at in self._newest()[1].items() if table == name})
