"""Summary reports over the ad fact.

All are hash group-bys: Spark aggregates partially on the map side, so the shuffle
carries one row per group and task and a hot campaign does not concentrate raw rows.
Ratios are always ratios of the summed measures, never means of row ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens import DEFAULT_ROAS_TARGET
from budgetlens.functions.columns import (
    adgroup_category, adgroup_product, blank_to, campaign_type, channel_label, iso_week_label,
    kpi_columns, ratio, ratio_or_null, roas_status,
)
from budgetlens.operators.calendar import with_calendar
from budgetlens.operators.ordering import ranked_within
from budgetlens.session import cut_lineage

MEASURE_SUMS = ["Impressions", "Clicks", "Spend", "Conversions", "ConversionValue"]
KPI_NAMES = ["CTR", "CPC", "ConvRate", "CPA", "ROAS", "Profit"]


def summarise(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the five measures per group and add KPIs computed from the sums."""
    sums = df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURE_SUMS])
    return sums.withColumns(kpi_columns()).select(*keys, *MEASURE_SUMS, *KPI_NAMES)


def category_summary(fact: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """Per (Category, Season): measures and KPIs."""
    df = with_calendar(fact, holiday_dim, ["Season"])
    return summarise(df, ["Category", "Season"])


def product_summary(fact: DataFrame) -> DataFrame:
    """Per (Category, ProductGroup, Campaign name): measures and KPIs."""
    return summarise(fact, ["Category", "ProductGroup", "Campaign"])


def holiday_impact(fact: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """Holiday, pre-holiday and normal days compared: sums, distinct days, daily averages, ROAS."""
    df = with_calendar(fact, holiday_dim, ["IsHoliday", "IsPreHoliday"])
    g = df.groupBy("IsHoliday", "IsPreHoliday").agg(
        F.sum("Spend").alias("Spend"), F.sum("Conversions").alias("Conversions"),
        F.sum("ConversionValue").alias("ConversionValue"),
        F.countDistinct("Date").alias("DayCount"))
    return g.select(
        "IsHoliday", "IsPreHoliday", "Spend", "Conversions", "ConversionValue", "DayCount",
        ratio_or_null("Spend", "DayCount").alias("AvgDailySpend"),
        ratio_or_null("ConversionValue", "DayCount").alias("AvgDailyRevenue"),
        ratio_or_null("ConversionValue", "Spend").alias("ROAS"),
        F.when(F.col("IsHoliday") == 1, "Holiday").when(F.col("IsPreHoliday") == 1, "Pre-Holiday")
        .otherwise("Normal Day").alias("PeriodLabel"))


def analysis_period(fact: DataFrame) -> DataFrame:
    """One row: AnalysisStartDate, AnalysisEndDate as 'yyyy-MM-dd' of the smallest and largest Date."""
    return fact.agg(F.date_format(F.min("Date"), "yyyy-MM-dd").alias("AnalysisStartDate"),
                    F.date_format(F.max("Date"), "yyyy-MM-dd").alias("AnalysisEndDate"))


def stamp_period(df: DataFrame, start: str | None = None, end: str | None = None,
                 period: DataFrame | None = None) -> DataFrame:
    """Add AnalysisStartDate / AnalysisEndDate, from literals or from a one-row period frame."""
    if period is not None:
        return df.crossJoin(F.broadcast(period))
    return df.withColumns({"AnalysisStartDate": F.lit(start).cast("string"), "AnalysisEndDate": F.lit(end).cast("string")})


def daily_rows(fact: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    """The daily report without its period stamp."""
    context = ["IsHoliday", "HolidayName", "Season"]
    return summarise(with_calendar(fact, holiday_dim, context), ["Date", "Campaign", "Channel", "Category", *context])


def daily_report(fact: DataFrame, holiday_dim: DataFrame,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily fact per campaign, channel and category with holiday and season context.

    The period stamp is the fact's own Date range unless ``start``/``end`` are given; the report
    is then written first, so that its range is read from it and not from the fact again.
    """
    out = daily_rows(fact, holiday_dim)
    if start is None:
        out = cut_lineage(out, "daily-report")
        return stamp_period(out, period=analysis_period(out))
    return stamp_period(out, start, end)


def weekly_report(fact: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    df = with_calendar(fact, holiday_dim, ["Season"]).withColumn("Week", iso_week_label("Date"))
    return summarise(df, ["Week", "Campaign", "Channel", "Category", "Season"])


def monthly_report(fact: DataFrame, holiday_dim: DataFrame) -> DataFrame:
    df = with_calendar(fact, holiday_dim, ["Season"]).withColumn("Month", F.date_format("Date", "yyyy-MM"))
    return summarise(df, ["Month", "Campaign", "Channel", "Category", "Season"])


ZERO_ACTIVITY_ADVICE = "Review campaign targeting, bids, and ad approvals."


def zero_activity_report(fact: DataFrame) -> DataFrame:
    """Campaigns with no impressions or no clicks over the whole fact."""
    g = fact.groupBy("CampaignId", "Campaign", "Channel").agg(
        F.sum("Impressions").alias("TotalImpressions"), F.sum("Clicks").alias("TotalClicks"),
        F.sum("Spend").alias("TotalSpend"), F.sum("Conversions").alias("TotalConversions"))
    return (g.filter((F.col("TotalImpressions") == 0) | (F.col("TotalClicks") == 0))
            .withColumn("IssueType", F.when(F.col("TotalImpressions") == 0, "Zero Impressions")
                        .otherwise("Zero Clicks"))
            .withColumn("Recommendation", F.lit(ZERO_ACTIVITY_ADVICE)))


def rule_based_fallback(fact: DataFrame, target: float = DEFAULT_ROAS_TARGET) -> DataFrame:
    """Budget actions per campaign segment from historical efficiency (no forecasts needed)."""
    keys = ["CampaignId", "Campaign", "Channel", "Category", "ProductGroup"]
    g = fact.groupBy(*keys).agg(F.sum("Spend").alias("Spend"), F.sum("Conversions").alias("Conversions"),
                                F.sum("ConversionValue").alias("ConversionValue"))
    spend_pos = F.col("Spend") != 0
    g = g.withColumns({
        "ROAS": F.when(spend_pos, ratio("ConversionValue", "Spend")).otherwise(0.0),
        "Profit": F.when(spend_pos, F.col("ConversionValue") - F.col("Spend")).otherwise(0.0),
    })
    action = (F.when(F.col("Spend") <= 0, "Review")
              .when(F.col("Conversions") <= 0, "Pause / Review")
              .when((F.col("ROAS") >= 1.1 * target) & (F.col("Profit") > 0), "Maintain / Slight Increase")
              .when((F.col("ROAS") < 0.9 * target) | (F.col("Profit") < 0), "Reduce Budget")
              .otherwise("Maintain"))
    return g.select(*keys, "Spend", "Conversions", "ConversionValue", "ROAS", "Profit",
                    action.alias("RecommendedAction"), F.col("Spend").alias("CurrentSpend"),
                    F.col("Spend").alias("RecommendedBudget"), F.lit("Low").alias("ConfidenceLevel"),
                    F.lit("Rule-based fallback").alias("DecisionBasis"))


def reference_benchmarks(fact: DataFrame) -> DataFrame:
    """Benchmarks per (CampaignType, Channel, Category, ProductGroup) with a ranking score."""
    keys = ["CampaignType", "Channel", "Category", "ProductGroup"]
    g = fact.groupBy(*keys).agg(
        F.sum("Spend").alias("TotalSpend"), F.sum("Clicks").alias("TotalClicks"),
        F.sum("Conversions").alias("TotalConversions"), F.sum("ConversionValue").alias("TotalRevenue"),
        F.countDistinct("Date").alias("DataDays"))
    g = g.withColumns({
        "ROAS": ratio("TotalRevenue", "TotalSpend"),
        "CPA": ratio("TotalSpend", "TotalConversions"),
        "ConversionRate": ratio("TotalConversions", "TotalClicks"),
        "AverageDailySpend": ratio("TotalSpend", "DataDays"),
    })
    score = (0.45 * F.col("ROAS") + 0.30 * F.log1p("TotalRevenue") + 0.15 * F.log1p("TotalConversions")
             + 0.10 * F.log1p("DataDays"))
    return g.withColumn("ReferenceScore", score)


def campaign_name_conflicts(fact: DataFrame) -> DataFrame:
    """Campaign names used by two or more CampaignIds (breaks one-to-one joins by name)."""
    return (fact.groupBy("Campaign").agg(F.countDistinct("CampaignId").alias("IdCount"),
                                         F.count("*").alias("Rows"))
            .filter(F.col("IdCount") >= 2))


def channel_labels(fact: DataFrame) -> DataFrame:
    return fact.select("Channel").distinct().select(
        "Channel", channel_label("Channel").alias("Label"),
        channel_label("Channel", turkish=True).alias("LabelTr"))


def filter_options(fact: DataFrame) -> DataFrame:
    """Distinct Campaign, Category and Channel values with their position in binary order.

    The distinct values per dimension form a small table (one row per name); the
    ranking window runs over that, never over fact rows.
    """
    dims = [F.struct(F.lit(d).alias("Dimension"), F.col(d).alias("Value")) for d in
            ("Campaign", "Category", "Channel")]
    vals = (fact.select(F.explode(F.array(*dims)).alias("x")).select("x.*")
            .filter(F.col("Value").isNotNull()).distinct())
    # Spark compares strings by their UTF-8 bytes, which is code point order.
    return ranked_within(vals, "Dimension", "Value", "Position")


def adgroup_split(raw_ad_rows: DataFrame) -> DataFrame:
    """Category and ProductGroup of every distinct ad group name (null/empty read as UNKNOWN)."""
    names = raw_ad_rows.select(blank_to("ad_group_name").alias("AdGroup")).distinct()
    return names.select("AdGroup", adgroup_category("AdGroup").alias("Category"),
                        adgroup_product("AdGroup").alias("ProductGroup"))


def campaign_types(raw_ad_rows: DataFrame) -> DataFrame:
    names = raw_ad_rows.select(blank_to("campaign_name").alias("Campaign")).distinct()
    return names.select("Campaign", campaign_type("Campaign").alias("CampaignType"))


def roas_target_gap(fact: DataFrame, target: float = DEFAULT_ROAS_TARGET) -> DataFrame:
    """Per CampaignId: ratio-of-sums ROAS against a target, with gap and status."""
    g = fact.groupBy("CampaignId").agg(F.sum("ConversionValue").alias("_r"), F.sum("Spend").alias("_s"))
    roas = ratio("_r", "_s")
    g = g.select("CampaignId", roas.alias("ROAS"), F.lit(target).alias("TargetROAS"))
    return g.select("*", (F.col("ROAS") - target).alias("ROASGap"),
                    ((F.col("ROAS") - target) / target * 100).alias("ROASGapPct"),
                    roas_status("ROAS", target).alias("ROASStatus"))
