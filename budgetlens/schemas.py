"""Declared schemas of the landed input tables; files are never read with inference."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

AD_ROWS = StructType([
    StructField("fetched_at", TimestampNTZType()),
    StructField("segment_date", StringType()),
    StructField("campaign_id", LongType()),
    StructField("campaign_name", StringType()),
    StructField("channel_type", StringType()),
    StructField("ad_group_id", LongType()),
    StructField("ad_group_name", StringType()),
    StructField("impressions", LongType()),
    StructField("clicks", LongType()),
    StructField("conversions", DoubleType()),
    StructField("conversions_value", DoubleType()),
    StructField("cost_micros", LongType()),
])

# Web-analytics report rows land as text; numbers are parsed by the loader.
WEB_ROWS = StructType([
    StructField("property_id", LongType()),
    StructField("report_date", StringType()),
    StructField("session_campaign_name", StringType()),
    StructField("session_source_medium", StringType()),
    StructField("sessions", StringType()),
    StructField("total_users", StringType()),
    StructField("engaged_sessions", StringType()),
    StructField("ecommerce_purchases", StringType()),
    StructField("purchase_revenue", StringType()),
])

HOLIDAYS = StructType([
    StructField("holiday_date", DateType()),
    StructField("holiday_name", StringType()),
    StructField("kind", StringType()),
    StructField("priority", IntegerType()),
])

BUDGET_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("as_of_date", DateType()),
    StructField("preset", StringType()),
    StructField("custom_start", StringType()),
    StructField("custom_end", StringType()),
    StructField("comparison", StringType()),
    StructField("compare_start", StringType()),
    StructField("compare_end", StringType()),
    StructField("plan_mode", StringType()),
    StructField("total_budget", DoubleType()),
    StructField("campaign_filter", ArrayType(StringType())),
    StructField("channel_filter", ArrayType(StringType())),
])

ANALYST_QUESTIONS = StructType([
    StructField("question_id", LongType()),
    StructField("asked_at", TimestampNTZType()),
    StructField("request_id", LongType()),
    StructField("question_text", StringType()),
])

BY_NAME = {
    "ad_rows": AD_ROWS,
    "web_rows": WEB_ROWS,
    "holidays": HOLIDAYS,
    "budget_requests": BUDGET_REQUESTS,
    "analyst_questions": ANALYST_QUESTIONS,
}
