"""Raw web-analytics report rows -> daily campaign x source/medium totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import UNKNOWN, numeric_text, ratio, strip_ws

WEB_COLUMNS = ["Date", "Campaign", "SourceMedium", "Sessions", "TotalUsers", "EngagedSessions",
               "Purchases", "PurchaseRevenue", "GA4ConversionRate", "GA4RevenuePerSession",
               "EngagementRate"]


def clean_dimension(c) -> F.Column:
    """Trim; null, empty or '(not set)' in any case becomes UNKNOWN; case is kept."""
    v = strip_ws(c)
    return F.when(v.isNull() | (v == "") | (F.lower(v) == "(not set)"), F.lit(UNKNOWN)).otherwise(v)


def parse_report_date(c="report_date"):
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def web_analytics_load(raw: DataFrame) -> DataFrame:
    """Sum all rows of a (Date, Campaign, SourceMedium) grain over all properties and add rates.

    Repeated rows are parts of one total and all count.  The group-by is partially
    aggregated map-side, so the shuffle carries at most one row per grain and task.
    """
    typed = raw.select(
        parse_report_date("report_date").alias("Date"),
        clean_dimension("session_campaign_name").alias("Campaign"),
        clean_dimension("session_source_medium").alias("SourceMedium"),
        numeric_text("sessions").alias("Sessions"),
        numeric_text("total_users").alias("TotalUsers"),
        numeric_text("engaged_sessions").alias("EngagedSessions"),
        numeric_text("ecommerce_purchases").alias("Purchases"),
        numeric_text("purchase_revenue").alias("PurchaseRevenue"),
    ).filter(F.col("Date").isNotNull())
    sums = typed.groupBy("Date", "Campaign", "SourceMedium").agg(
        *[F.sum(c).alias(c) for c in ["Sessions", "TotalUsers", "EngagedSessions", "Purchases",
                                      "PurchaseRevenue"]])
    has_sessions = F.col("Sessions") > 0
    return sums.select(
        *sums.columns,
        F.when(has_sessions, ratio("Purchases", "Sessions")).otherwise(0.0).alias("GA4ConversionRate"),
        F.when(has_sessions, ratio("PurchaseRevenue", "Sessions")).otherwise(0.0)
        .alias("GA4RevenuePerSession"),
        F.when(has_sessions, ratio("EngagedSessions", "Sessions")).otherwise(0.0).alias("EngagementRate"),
    )
