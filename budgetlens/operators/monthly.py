"""Recommendations per calendar month, and how well they foresaw the month after.

The campaign rules group and join on CampaignId alone.  Here that id becomes the pair of
month and campaign, so every rule applies to each month as if no other month existed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.operators import planning, scenarios
from budgetlens.session import cut_lineage


def by_month(fact: DataFrame) -> DataFrame:
    """The fact with each campaign's months as campaigns of their own."""
    return fact.withColumn("CampaignId", F.struct(F.trunc("Date", "month").alias("Month"), F.col("CampaignId").alias("Id")))


def recommendation_history(rows: DataFrame) -> DataFrame:
    """Decision rows of a monthly fact, stamped with the first and last day of their month."""
    month = F.col("CampaignId.Month")
    return rows.select(
        month.alias("AnalysisStartDate"), F.last_day(month).alias("AnalysisEndDate"), F.col("CampaignId.Id").alias("CampaignId"),
        "CurrentSpend", "RecommendedBudget", "PredictedROAS", "RevenueUplift", "ConfidenceLevel", "RecommendedAction")


def recommendation_backtest(fact: DataFrame) -> DataFrame:
    """Each month's expected daily revenue at the daily spend of the following month, next to what came in.

    One pass over the fact gives the daily averages per month; they serve both as the curve
    of their own month and as the outcome of the month before.
    """
    history = cut_lineage(scenarios.campaign_daily_history(by_month(fact)), "monthly-history")
    curves = planning.scenario_curves(scenarios.scenario_grid(history))
    before = F.struct(F.add_months("CampaignId.Month", -1).alias("Month"), F.col("CampaignId.Id").alias("Id"))
    outcome = history.select(before.alias("CampaignId"), F.col("AvgSpend").alias("PlannedBudget"),
                             F.col("AvgRevenue").alias("ActualRevenue")).join(history, "CampaignId", "left_semi")
    expected = planning.plan_interpolation(outcome, curves, ("ActualRevenue",))
    error = F.try_divide(F.col("PlannedRevenue") - F.col("ActualRevenue"), F.col("ActualRevenue")) * 100
    return expected.select(
        "CampaignId.Month", F.col("CampaignId.Id").alias("CampaignId"), F.col("PlannedBudget").alias("ActualSpend"),
        "ActualRevenue", F.col("PlannedRevenue").alias("ExpectedRevenue"), error.alias("ErrorPct"), "OutsideRange")
