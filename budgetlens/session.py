"""Session settings and the shared work folder for checkpoints and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC dates, adaptive execution with skew-join
# splitting, and dynamic partition overwrite for partition-wise reruns.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "budgetlens",
                  conf: dict[str, str] | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, staged outputs and stream state below it, so the
    folder must be visible to every executor (a distributed file system on a
    cluster).  Raises when it is not configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, purpose: str = "stage"):
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    The result has no lineage beyond the written files, so later stages neither
    recompute it nor lose it with an executor.  Unlike an eager RDD checkpoint, the
    data are computed once (the write), and reads prune columns.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by ``mapInPandas`` stages).

    Zips the package into the shared work folder and registers it with ``addPyFile``;
    done once per application.  When the work folder is not a local path, the package
    is expected to be shipped with ``--py-files``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = f"{local}/pyfiles-{uuid.uuid4().hex[:12]}"
    os.makedirs(target_dir, exist_ok=True)
    target = f"{target_dir}/budgetlens.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def store_and_read(df, path: str, partition_cols: list[str] | None = None, dynamic: bool = True):
    """Write ``df`` (optionally partitioned) and return the stored rows with ``df``'s schema.

    With ``dynamic`` only the partitions present in ``df`` are replaced on rerun.  The
    rebalance hint lets adaptive execution group rows by partition value while splitting
    oversized values and merging small ones, so files are neither tiny nor huge.
    Reading back with the declared schema keeps partition columns' types and order.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = out.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
