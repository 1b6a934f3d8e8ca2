"""What later fetches change in the daily report, and a stored report that is kept current by it."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.functions.columns import adgroup_category
from budgetlens.operators.reports import MEASURE_SUMS, daily_rows
from budgetlens.sources.ads_fact import before_and_after
from budgetlens.sources.releases import Releases

REPORT_KEY = ["Date", "Campaign", "Channel", "Category"]
TOLERANCE = 1e-6


def daily_report_changes(raw: DataFrame, since: str) -> DataFrame:
    """Rows that the fetches from ``since`` on add to the daily report, change in it or remove from it.

    Both states of every fact row come from one aggregation of the landed rows.  Differences are
    summed over restated rows only, so the order of summation never shows up as a change.
    """
    facts = before_and_after(raw, since)
    fields = ["Campaign", "Channel", "AdGroup", *MEASURE_SUMS]
    same = reduce(and_, (F.col(f"Before.{c}").eqNullSafe(F.col(f"After.{c}")) for c in fields))
    sides = F.array(*[F.struct(F.lit(sign).alias("_sign"), *[F.col(f"{side}.{c}").alias(c) for c in fields])
                      for sign, side in ((-1, "Before"), (1, "After"))])
    rows = (facts.select("Date", same.alias("_same"), F.inline(sides)).filter(F.col("AdGroup").isNotNull())
            .withColumn("Category", adgroup_category("AdGroup")))
    after = F.col("_sign") > 0
    sums = rows.groupBy(*REPORT_KEY).agg(
        F.count_if(~after).alias("_before"), F.count_if(after).alias("_after"),
        *[F.sum(F.when(after, F.col(m))).alias(m) for m in MEASURE_SUMS],
        *[F.sum(F.when(F.col("_same"), 0).otherwise(F.col("_sign") * F.col(m))).alias(f"_{m}") for m in MEASURE_SUMS])
    differs = reduce(or_, (F.abs(f"_{m}") > TOLERANCE for m in MEASURE_SUMS))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").when(differs, "changed")
    return sums.withColumn("Change", change).filter(F.col("Change").isNotNull()).select(*REPORT_KEY, "Change", *MEASURE_SUMS)


def changed_report(report: DataFrame, changes: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """``report`` with ``changes`` applied; applying them again changes nothing."""
    kept = report.join(changes.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    return kept.unionByName(daily_rows(changes.filter(F.col("Change") != "removed"), holiday_dim))


def update_stored_report(spark: SparkSession, path: str, changes: DataFrame, holiday_dim: DataFrame) -> None:
    """Apply ``changes`` to the daily report stored below ``path``, writing anew only the days they touch."""
    store = Releases(spark, path)
    days = [row.Date for row in changes.select("Date").distinct().collect()]  # bounded by the calendar
    if days:
        schema = daily_rows(changes, holiday_dim).schema
        report = store.read("daily", schema).filter(F.col("Date").isin(days))
        staged = store.stage({"daily": changed_report(report, changes, holiday_dim)}, ["Date"])
        store.release(staged, ["daily"], without=[("daily", f"Date={day}") for day in days])
