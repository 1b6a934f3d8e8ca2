"""Spend alerts kept current from the feed of fetched ad rows.

Each micro-batch is merged into the stored ad fact.  Then the daily spend of the campaign days
it touched is renewed, and the alerts of those campaigns are reckoned anew.  Daily spend and
alerts lie in buckets of campaigns and change together in one release, so a later fetch adds
alerts and withdraws those it disproves, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.operators.alerts import daily_spend, spend_alerts
from budgetlens.session import cut_lineage
from budgetlens.sources.ads_fact import clean_ad_rows, read_stored_fact
from budgetlens.sources.releases import Releases
from budgetlens.streaming.ingest import start_ingest

DAYS = "CampaignId long, Date date, Micros long, Campaigns int"
ALERTS = "CampaignId long, Date date, Spend double, UsualSpend double, Campaigns int"
BUCKETS = 64


def renew_alerts(batch: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """Bring the stored alerts of the batch's campaigns up to date with the stored fact."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("CampaignId"), F.lit(buckets)).cast("int").alias("Campaigns")
    touched = cut_lineage(clean_ad_rows(batch).where("Date is not null").select("CampaignId", "Date", bucket).distinct(), "touched")
    numbers = [row[0] for row in touched.select("Campaigns").distinct().collect()]  # at most ``buckets``
    if not numbers:
        return
    # Dates are bounded by the calendar; broadcasting them prunes the partitions read.
    fact = read_stored_fact(spark, f"{store}/fact").join(F.broadcast(touched.select("Date").distinct()), "Date", "left_semi")
    changed = daily_spend(fact.join(touched, ["CampaignId", "Date"], "left_semi"))
    alerts = Releases(spark, f"{store}/alerts")
    kept = (alerts.read("days", DAYS).where(F.col("Campaigns").isin(numbers))
            .join(touched, ["CampaignId", "Date"], "left_anti").select("CampaignId", "Date", "Micros"))
    days = cut_lineage(kept.unionByName(changed), "days").withColumn("Campaigns", bucket)
    staged = alerts.stage({"days": days, "alerts": spend_alerts(days).withColumn("Campaigns", bucket)}, ["Campaigns"])
    alerts.release(staged, ["days", "alerts"], [("alerts", f"Campaigns={n}") for n in numbers])


def start_alerts(spark: SparkSession, landing_dir: str, store: str, max_files_per_trigger: int = 1,
                 available_now: bool = True):
    """Start the query that keeps fact and alerts below ``store`` current; returns the ``StreamingQuery``."""
    return start_ingest(spark, landing_dir, f"{store}/fact", f"{store}/checkpoint", f"{store}/quarantine",
                        max_files_per_trigger, available_now, then=lambda batch, _: renew_alerts(batch, store))


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts that hold after all batches so far."""
    return Releases(spark, f"{store}/alerts").read("alerts", ALERTS).drop("Campaigns")
