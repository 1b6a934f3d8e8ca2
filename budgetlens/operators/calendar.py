"""Calendar context per activity date: weekday, ISO week, season, holiday proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import (
    HOLIDAY_MULTIPLIER, POST_HOLIDAY_MULTIPLIER, PRE_HOLIDAY_MULTIPLIER, season, season_multiplier,
)

PRE_HOLIDAY_DAYS = 7
POST_HOLIDAY_DAYS = 2

CALENDAR_COLUMNS = ["Date", "DayOfWeek", "DayOfMonth", "MonthNum", "WeekOfYear", "IsWeekend",
                    "Quarter", "Year", "IsHoliday", "HolidayName", "DaysToHoliday",
                    "DaysAfterHoliday", "IsPreHoliday", "IsPostHoliday", "Season",
                    "SeasonROASMultiplier", "ExpectedROASMultiplier"]


def holiday_context(holiday_dim: DataFrame, pre_days: int = PRE_HOLIDAY_DAYS,
                    post_days: int = POST_HOLIDAY_DAYS) -> DataFrame:
    """``Date, _name, _to, _after`` for holidays and the days near them.

    ``_to`` counts the days to the nearest later holiday, ``_after`` those since the nearest
    earlier one.  The range condition "a holiday within k days" becomes a join on the Date,
    as every holiday is listed with the days around it; the calendar bounds the result.
    """
    near = F.explode(F.sequence(F.lit(-pre_days), F.lit(post_days))).alias("k")
    days = holiday_dim.select("HolidayDate", "HolidayName", near).withColumn("Date", F.date_add("HolidayDate", F.col("k")))
    return days.groupBy("Date").agg(
        F.max(F.when(F.col("k") == 0, F.col("HolidayName"))).alias("_name"),
        F.min(F.when(F.col("k") < 0, -F.col("k"))).alias("_to"), F.min(F.when(F.col("k") > 0, F.col("k"))).alias("_after"))


def calendar_columns() -> dict[str, F.Column]:
    """The calendar columns of a row with ``Date`` and its ``holiday_context``."""
    holiday = F.col("_name").isNotNull()
    to, after = (F.when(holiday, 0).otherwise(F.coalesce(c, F.lit(0))) for c in ("_to", "_after"))
    event = (F.when(holiday, HOLIDAY_MULTIPLIER).when(to > 0, PRE_HOLIDAY_MULTIPLIER)
             .when(after > 0, POST_HOLIDAY_MULTIPLIER).otherwise(1.0))
    return {
        "DayOfWeek": F.weekday("Date"), "DayOfMonth": F.dayofmonth("Date"), "MonthNum": F.month("Date"),
        "WeekOfYear": F.weekofyear("Date"), "IsWeekend": F.when(F.weekday("Date") >= 5, 1).otherwise(0),
        "Quarter": F.quarter("Date"), "Year": F.year("Date"), "IsHoliday": holiday.cast("int"),
        "HolidayName": F.coalesce("_name", F.lit("")), "DaysToHoliday": to.cast("int"), "DaysAfterHoliday": after.cast("int"),
        "IsPreHoliday": (to > 0).cast("int"), "IsPostHoliday": (after > 0).cast("int"), "Season": season("Date"),
        "SeasonROASMultiplier": season_multiplier(season("Date")),
        "ExpectedROASMultiplier": season_multiplier(season("Date")) * event,
    }


def with_calendar(rows: DataFrame, holiday_dim: DataFrame, columns: list[str] | None = None,
                  pre_days: int = PRE_HOLIDAY_DAYS, post_days: int = POST_HOLIDAY_DAYS) -> DataFrame:
    """Add calendar ``columns`` (all if not given) to every row by its ``Date``.

    They are expressions over the Date and a broadcast of the few days near holidays, so
    ``rows`` are read once.
    """
    near = F.broadcast(holiday_context(holiday_dim, pre_days, post_days))
    wanted = calendar_columns()
    return rows.join(near, "Date", "left").select(*rows.columns, *[wanted[c].alias(c) for c in columns or wanted])


def calendar_features(dates: DataFrame, holiday_dim: DataFrame,
                      pre_days: int = PRE_HOLIDAY_DAYS, post_days: int = POST_HOLIDAY_DAYS) -> DataFrame:
    """One row per distinct Date of ``dates`` with its calendar and holiday context."""
    days = dates.select("Date").filter(F.col("Date").isNotNull()).distinct()
    return with_calendar(days, holiday_dim, None, pre_days, post_days).select(*CALENDAR_COLUMNS)
