"""Holiday calendar rows -> one name per holiday date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """HolidayDate, HolidayName: the highest-priority name of each date, ties to the smallest name.

    The result has at most one row per calendar day, so its size is bounded by the
    length of the calendar (a few thousand rows for a decade) and it may be broadcast.
    """
    best = F.min(F.struct((-F.col("priority")).alias("p"), F.col("holiday_name").alias("n")))
    return (holidays.groupBy(F.col("holiday_date").alias("HolidayDate"))
            .agg(best.alias("_b"))
            .select("HolidayDate", F.col("_b.n").alias("HolidayName")))
