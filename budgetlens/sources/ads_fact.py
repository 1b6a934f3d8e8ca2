"""Landed ad-group-day rows -> the clean ad fact.

Grain of the fact: (Date, CampaignId, AdGroupId).  A grain may be fetched many times;
the row with the latest ``fetched_at`` is the true one.  The choice is an
aggregation (``max`` of a struct led by the fetch time) over rows that were dealt by
campaign and day, so it is not hurt by a hot campaign.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from budgetlens.functions.columns import (
    adgroup_category, adgroup_product, blank_to, campaign_type,
)
from budgetlens.sources.releases import Releases

GRAIN = ["Date", "CampaignId", "AdGroupId"]

FACT_COLUMNS = ["Date", "CampaignId", "Campaign", "Channel", "AdGroupId", "AdGroup",
                "Impressions", "Clicks", "Conversions", "ConversionValue", "Spend",
                "Category", "ProductGroup", "CampaignType"]

FACT_SCHEMA = StructType([
    StructField("Date", DateType()), StructField("CampaignId", LongType()), StructField("Campaign", StringType()),
    StructField("Channel", StringType()), StructField("AdGroupId", LongType()), StructField("AdGroup", StringType()),
    StructField("Impressions", LongType()), StructField("Clicks", LongType()),
    StructField("Conversions", DoubleType()), StructField("ConversionValue", DoubleType()),
    StructField("Spend", DoubleType()), StructField("Category", StringType()),
    StructField("ProductGroup", StringType()), StructField("CampaignType", StringType()),
])

# The stored fact also keeps each row's fetch time, for later upserts, and its hash bucket.
STORED_SCHEMA = StructType([*FACT_SCHEMA, StructField("FetchedAt", TimestampNTZType()), StructField("Bucket", IntegerType())])

_PAYLOAD = ["Campaign", "Channel", "AdGroup", "Impressions", "Clicks", "Conversions",
            "ConversionValue", "Spend"]

def parse_segment_date(c="segment_date"):
    """A strict yyyy-MM-dd calendar day; anything else (blank, 2025-02-30, 20250131) is null.

    Every landed row passes here, often twice, so the length tells the rest: longer years and
    signs are all that the format allows beyond ten characters.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(s) == 10, F.try_to_date(s, "yyyy-MM-dd"))


def clean_ad_rows(raw: DataFrame) -> DataFrame:
    """Typed, defaulted rows with their fetch time; rows with an invalid date are kept (Date null)."""
    return raw.select(
        F.col("fetched_at").alias("FetchedAt"),
        parse_segment_date("segment_date").alias("Date"),
        F.coalesce(F.col("campaign_id"), F.lit(0)).cast("long").alias("CampaignId"),
        blank_to("campaign_name").alias("Campaign"),
        blank_to("channel_type").alias("Channel"),
        F.coalesce(F.col("ad_group_id"), F.lit(0)).cast("long").alias("AdGroupId"),
        blank_to("ad_group_name").alias("AdGroup"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("Impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("Clicks"),
        F.coalesce(F.col("conversions"), F.lit(0.0)).alias("Conversions"),
        F.coalesce(F.col("conversions_value"), F.lit(0.0)).alias("ConversionValue"),
        (F.coalesce(F.col("cost_micros"), F.lit(0)) / 1e6).alias("Spend"),
    )


def quarantine_ad_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot enter the fact, with the reason."""
    s = F.col("segment_date")
    reason = (F.when(s.isNull(), "null_date")
              .when(parse_segment_date(s).isNull(), "invalid_date"))
    return raw.withColumn("QuarantineReason", reason).filter(F.col("QuarantineReason").isNotNull())


def by_campaign_day(cleaned: DataFrame) -> DataFrame:
    """The rows with a valid Date, dealt to tasks by campaign and day.

    Repeated fetches are rare within a file, so combining them before the shuffle saves next to
    nothing, but sorts a whole input split in memory.  Dealt first, a task sorts only its share.
    """
    return cleaned.filter(F.col("Date").isNotNull()).repartition("CampaignId", "Date")


def latest_per_grain(cleaned: DataFrame) -> DataFrame:
    """Keep, per grain, the row of the latest fetch, with its ``FetchedAt``.

    Exact repeats collapse; rows tied on the latest fetch time but differing are
    resolved deterministically by their values, so reruns give the same rows.
    Rows with a null Date are dropped (they belong to the quarantine).
    """
    best = F.max(F.struct(F.col("FetchedAt"), *[F.col(c) for c in _PAYLOAD])).alias("_best")
    agg = by_campaign_day(cleaned).groupBy(*GRAIN).agg(best)
    return agg.select(*GRAIN, F.col("_best.FetchedAt").alias("FetchedAt"),
                      *[F.col(f"_best.{c}").alias(c) for c in _PAYLOAD])


def before_and_after(raw: DataFrame, since: str) -> DataFrame:
    """Per grain the latest row of the fetches before ``since`` (``Before``, null if none) and of all (``After``)."""
    row = F.struct("FetchedAt", *_PAYLOAD)
    early = F.col("FetchedAt") < F.lit(since).cast("timestamp_ntz")
    return (by_campaign_day(clean_ad_rows(raw)).groupBy(*GRAIN)
            .agg(F.max(F.when(early, row)).alias("Before"), F.max(row).alias("After")))


def fact_versions(raw: DataFrame, dated: Callable[[DataFrame], DataFrame], column: str) -> DataFrame:
    """Per grain its latest ``Row`` at every value of ``column``, which ``dated`` adds and which grows with the fetch time."""
    return by_campaign_day(dated(clean_ad_rows(raw))).groupBy(*GRAIN, column).agg(F.max(F.struct("FetchedAt", *_PAYLOAD)).alias("Row"))


def add_derived_columns(fact: DataFrame) -> DataFrame:
    """Category and ProductGroup from the ad group name, CampaignType from the campaign name."""
    return fact.select(
        *[c for c in fact.columns],
        adgroup_category("AdGroup").alias("Category"),
        adgroup_product("AdGroup").alias("ProductGroup"),
        campaign_type("Campaign").alias("CampaignType"),
    )


def ads_fact_with_fetch_time(raw: DataFrame) -> DataFrame:
    """The fact plus the ``FetchedAt`` of every stored grain (kept for later upserts)."""
    fact = add_derived_columns(latest_per_grain(clean_ad_rows(raw)))
    return fact.select(*FACT_COLUMNS, "FetchedAt")


def ads_fact_load(raw: DataFrame) -> DataFrame:
    """Clean ad fact: one row per (Date, CampaignId, AdGroupId), latest fetch winning."""
    return ads_fact_with_fetch_time(raw).select(*FACT_COLUMNS)


def ads_fact_upsert(existing_with_fetch: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Merge a fetched batch into a stored fact (which carries ``FetchedAt``).

    Per grain the latest fetch over both sides wins, so re-applying a batch is a
    no-op and an older batch row never overwrites a newer stored one.
    """
    stored = existing_with_fetch.select("FetchedAt", *GRAIN, *_PAYLOAD)
    incoming = clean_ad_rows(batch_raw).select("FetchedAt", *GRAIN, *_PAYLOAD)
    merged = add_derived_columns(latest_per_grain(stored.unionByName(incoming)))
    return merged.select(*FACT_COLUMNS, "FetchedAt")


# Hash sub-partitions under Date for the stored fact.  A day of a large account is big;
# with buckets, a late row rewrites one (Date, Bucket) leaf instead of the whole day.
DEFAULT_FACT_BUCKETS = 1


def fact_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("CampaignId", "AdGroupId"), F.lit(buckets)).cast("int")


def touched_partitions(batch_raw: DataFrame, buckets: int = DEFAULT_FACT_BUCKETS) -> DataFrame:
    """Distinct (Date, Bucket) of a batch's valid rows: the stored leaves an upsert rewrites."""
    return (clean_ad_rows(batch_raw).filter(F.col("Date").isNotNull())
            .select("Date", fact_bucket(buckets).alias("Bucket")).distinct())


def store_fact(spark: SparkSession, fact: DataFrame, path: str, buckets: int = DEFAULT_FACT_BUCKETS) -> None:
    """Store a fact with its ``FetchedAt`` by Date and hash Bucket; only leaves present in ``fact`` are replaced."""
    store = Releases(spark, path)
    staged = store.stage({"fact": fact.withColumn("Bucket", fact_bucket(buckets)).select(*STORED_SCHEMA.names)}, ["Date", "Bucket"])
    store.release(staged, ["fact"])


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with ``FetchedAt`` and ``Bucket``; no rows if none was stored yet."""
    return Releases(spark, path).read("fact", STORED_SCHEMA)


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact in the loader's columns."""
    return stored_fact(spark, path).select(*FACT_COLUMNS)


def upsert_into_stored_fact(spark: SparkSession, fact_path: str, batch_raw: DataFrame, quarantine_path: str | None = None,
                            buckets: int = DEFAULT_FACT_BUCKETS, batch_id: str | None = None) -> None:
    """Apply a batch to a stored fact, writing anew only the (Date, Bucket) leaves it touches.

    Readers see the fact before or after the batch, never between.  Merging is idempotent, so a
    batch can be applied again after a failure at any point.  Quarantined rows of a batch with
    ``batch_id`` replace those that an earlier attempt wrote.
    """
    if quarantine_path:
        target = f"{quarantine_path.rstrip('/')}/batch={batch_id or uuid.uuid4().hex}"
        quarantine_ad_rows(batch_raw).write.mode("overwrite").parquet(target)
    # One row per leaf, bounded by days and buckets; broadcasting them prunes the partitions read.
    touched = F.broadcast(touched_partitions(batch_raw, buckets))
    stored = stored_fact(spark, fact_path).join(touched, ["Date", "Bucket"], "left_semi")
    store_fact(spark, ads_fact_upsert(stored, batch_raw), fact_path, buckets)


# --- Validation report --------------------------------------------------------------

QUALITY_PROBLEMS = ["invalid_date", "missing_campaign_id", "missing_ad_group_id",
                    "missing_campaign_name", "missing_measure", "repeated_row", "superseded"]


def ad_rows_quality(raw: DataFrame) -> DataFrame:
    """Count every data problem of the landed rows (a row may count under several).

    One aggregation counts the problems of single rows, the other exact duplicates (rows equal in
    all columns) and superseded rows (rows older than their grain's latest fetch).  Rows are dealt
    by campaign and day before the latter, since nearly all of its groups are single rows, which
    would fill the memory of a task that reads a large file.
    """
    measures = ["impressions", "clicks", "conversions", "conversions_value", "cost_micros"]
    d = parse_segment_date("segment_date")
    per_row = raw.agg(
        F.count_if(d.isNull()).alias("invalid_date"),
        F.count_if(F.col("campaign_id").isNull()).alias("missing_campaign_id"),
        F.count_if(F.col("ad_group_id").isNull()).alias("missing_ad_group_id"),
        F.count_if(F.col("campaign_name").isNull() | (F.col("campaign_name") == ""))
        .alias("missing_campaign_name"),
        F.count_if(F.greatest(*[F.col(m).isNull().cast("int") for m in measures]) == 1)
        .alias("missing_measure"),
    )
    grain = {"_d": d, "_c": F.coalesce(F.col("campaign_id"), F.lit(0)), "_a": F.coalesce(F.col("ad_group_id"), F.lit(0))}
    distinct = raw.withColumns(grain).repartition("_c", "_d").groupBy(*grain, *raw.columns).agg(F.count("*").alias("_n"))
    # Rows older than their grain's latest fetch = rows of the grain minus rows at the latest time.
    per_time = distinct.groupBy(*grain, "fetched_at").agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeated"))
    per_grain = per_time.groupBy(*grain).agg((F.sum("_n") - F.max_by("_n", "fetched_at")).alias("_older"), F.sum("_repeated").alias("_repeated"))
    groups = per_grain.agg(F.coalesce(F.sum("_repeated"), F.lit(0)).alias("repeated_row"),
                           F.coalesce(F.sum(F.when(F.col("_d").isNotNull(), F.col("_older"))), F.lit(0)).alias("superseded"))
    wide = per_row.crossJoin(groups)
    stack = ", ".join(f"'{p}', cast({p} as long)" for p in QUALITY_PROBLEMS)
    return wide.select(F.expr(f"stack({len(QUALITY_PROBLEMS)}, {stack}) as (Problem, Rows)"))
