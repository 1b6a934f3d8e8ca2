"""Access to the landed tables of one folder and to the shared derived inputs."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.session import cut_lineage
from budgetlens.sources import landed
from budgetlens.sources.ads_fact import ads_fact_load, read_stored_fact
from budgetlens.sources.holidays import holiday_calendar
from budgetlens.sources.web_analytics import web_analytics_load


def within(column: str, periods: tuple[tuple[str, str], ...]) -> Column:
    """Whether a date, or its ISO text, lies in one of the inclusive ``periods``; without any, always."""
    if not periods:
        return F.lit(True)
    return reduce(or_, (F.col(column).between(*sorted(period)) for period in periods))


class Tables:
    """Lazily read tables of ``folder`` and the clean inputs derived from them.

    ``fact_path`` points at a stored ad fact (written by the load job, the upserts or the
    stream).  Jobs then read it instead of re-deriving the fact from the landed rows, and
    Date filters prune partitions at the scan.  ``periods`` limit the fact and the web
    totals to some days; ISO dates sort as text, so the scan of landed rows skips the rest.
    """

    def __init__(self, spark: SparkSession, folder: str, fact_path: str | None = None,
                 periods: tuple[tuple[str, str], ...] = ()):
        self.spark = spark
        self.folder = folder
        self.fact_path = fact_path
        self.periods = periods

    def raw(self, name: str) -> DataFrame:
        return landed.read_table(self.spark, self.folder, name)

    @cached_property
    def ad_rows(self) -> DataFrame:
        return self.raw("ad_rows")

    @cached_property
    def fact(self) -> DataFrame:
        if self.fact_path:
            return read_stored_fact(self.spark, self.fact_path).filter(within("Date", self.periods))
        return ads_fact_load(self.ad_rows.filter(within("segment_date", self.periods)))

    def keep_fact(self) -> Tables:
        """Write the fact once to the shared work folder, for jobs that read it many times."""
        self.fact = cut_lineage(self.fact, "fact")
        return self

    @cached_property
    def holiday_dim(self) -> DataFrame:
        return holiday_calendar(self.raw("holidays"))

    @cached_property
    def web(self) -> DataFrame:
        return web_analytics_load(self.raw("web_rows")).filter(within("Date", self.periods))

    @cached_property
    def requests(self) -> DataFrame:
        return self.raw("budget_requests")

    @cached_property
    def questions(self) -> DataFrame:
        return self.raw("analyst_questions")
