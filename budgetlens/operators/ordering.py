"""Numbering rows in a global order without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.session import cut_lineage


def ranked_within(df: DataFrame, group: str, order: str, name: str = "Position",
                  partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name`` (of type ``kind``) = 1-based position of ``order`` within ``group`` (values assumed distinct).

    Rows are range-partitioned on (group, order), so every range holds consecutive
    values; they are numbered inside each range, and each range is offset by the row
    counts of the earlier ranges of the same group.  The offsets table has one row per
    (range, group) and is broadcast; no task ever holds a whole group.  Range bounds are
    sampled, so the ranges are written once and both branches read the same ones.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(df.repartitionByRange(n, group, order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("_range", group).count()
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_range", group).orderBy(order)
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), ["_range", group])
            .withColumn(name, (F.col("_off") + F.col("_local")).cast(kind))
            .drop("_range", "_local", "_off"))
