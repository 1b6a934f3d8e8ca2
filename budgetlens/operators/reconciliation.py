"""Ad spend and ad-reported revenue next to what web analytics recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import UNKNOWN, ratio, strip_ws

AD_MEASURES = {"AdSpend": "Spend", "AdConversions": "Conversions", "AdRevenue": "ConversionValue"}
WEB_MEASURES = {"Sessions": "Sessions", "Purchases": "Purchases", "WebRevenue": "PurchaseRevenue"}


def campaign_key(name: str) -> Column:
    """A campaign name without case and padding; upper-casing first makes dotless and dotted i agree."""
    # Trimmed in between, because Spark reduces lower(upper(x)) to lower(x), which tells the two apart.
    key = F.lower(strip_ws(F.upper(name)))
    return F.when(key == "", UNKNOWN.lower()).otherwise(key)


def ads_web_reconciliation(fact: DataFrame, web: DataFrame) -> DataFrame:
    """One row per day and campaign key of either side; both sides meet in one aggregation."""
    def side(rows: DataFrame, name: str, own: dict[str, str], other: dict[str, str]) -> DataFrame:
        return rows.select("Date", campaign_key("Campaign").alias("CampaignKey"), F.lit(name).alias("Side"),
                           *[F.col(c).cast("double").alias(m) for m, c in own.items()],
                           *[F.lit(0.0).alias(m) for m in other])

    rows = side(fact, "ads", AD_MEASURES, WEB_MEASURES).unionByName(side(web, "web", WEB_MEASURES, AD_MEASURES))
    measures = [*AD_MEASURES, *WEB_MEASURES]
    sums = rows.groupBy("Date", "CampaignKey").agg(F.min("Side").alias("_first"), F.max("Side").alias("_last"),
                                                   *[F.sum(m).alias(m) for m in measures])
    status = (F.when(F.col("CampaignKey") == UNKNOWN.lower(), "unattributed")
              .when(F.col("_first") != F.col("_last"), "both").otherwise(F.concat("_first", F.lit("_only"))))
    return sums.select("Date", "CampaignKey", status.alias("Status"), *measures, ratio("WebRevenue", "AdSpend").alias("WebROAS"))
