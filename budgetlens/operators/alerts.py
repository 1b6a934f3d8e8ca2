"""Campaign days that spend far more than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USUAL_DAYS = 7


def daily_spend(fact: DataFrame) -> DataFrame:
    """Spend per campaign and day in whole millionths, so comparisons are exact."""
    return fact.groupBy("CampaignId", "Date").agg(F.sum(F.round(F.col("Spend") * 1e6).cast("long")).alias("Micros"))


def spend_alerts(days: DataFrame) -> DataFrame:
    """Days of ``daily_spend`` with over one and a half times the mean of the seven days with data before.

    A window holds the days of one campaign, which the calendar bounds.
    """
    earlier = Window.partitionBy("CampaignId").orderBy("Date").rowsBetween(-USUAL_DAYS, -1)
    usual = days.withColumns({"_sum": F.sum("Micros").over(earlier), "_n": F.count("Micros").over(earlier)})
    high = usual.where((F.col("_sum") > 0) & (2 * F.col("Micros") * F.col("_n") > 3 * F.col("_sum")))
    return high.select("CampaignId", "Date", (F.col("Micros") / 1e6).alias("Spend"),
                       (F.col("_sum") / F.col("_n") / 1e6).alias("UsualSpend"))
