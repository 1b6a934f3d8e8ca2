"""Which name every campaign had, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.columns import UNKNOWN, campaign_type, strip_ws


def campaign_name_history(fact: DataFrame) -> DataFrame:
    """One row per unbroken run of the same name over a campaign's days, with the days it was valid.

    A day's name is the one that most of the campaign's rows carry, ties going to the smallest.
    Rows without a campaign id or a name tell nothing.  Days without data do not end a run, and the
    last run is open.  The windows hold the days of one campaign, which the calendar bounds.
    """
    named = fact.filter((F.col("CampaignId") != 0) & (F.col("Campaign") != UNKNOWN) & (strip_ws("Campaign") != ""))
    daily = (named.groupBy("CampaignId", "Date", "Campaign").agg((-F.count("*")).alias("_n"))
             .groupBy("CampaignId", "Date").agg(F.min(F.struct("_n", "Campaign")).alias("_best"))
             .select("CampaignId", "Date", "_best.Campaign"))
    by_day = Window.partitionBy("CampaignId").orderBy("Date")
    runs = daily.withColumn("_before", F.lag("Campaign").over(by_day)).filter(~F.col("Campaign").eqNullSafe(F.col("_before")))
    return runs.select("CampaignId", F.row_number().over(by_day).alias("Version"), "Campaign",
                       campaign_type("Campaign").alias("CampaignType"), F.col("Date").alias("ValidFrom"),
                       F.date_sub(F.lead("Date").over(by_day), 1).alias("ValidTo"))
