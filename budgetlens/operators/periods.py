"""Period analytics for the dashboard: presets, comparisons, KPIs, trends, campaign tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens import DEFAULT_ROAS_TARGET
from budgetlens.functions.columns import pct_change, ratio, roas_status
from budgetlens.functions.dates import (
    comparison_range, days_between, parse_iso_date, parse_user_date, resolve_preset,
)
from budgetlens.session import cut_lineage

COVERAGE_THRESHOLD = 0.80


def _d(x) -> F.Column:
    return F.lit(dt.date.fromisoformat(x) if isinstance(x, str) else x)


# --- Request periods ------------------------------------------------------------------

def _parsed(requests: DataFrame) -> DataFrame:
    """Requests with their custom bounds parsed once."""
    return requests.select("*", parse_user_date("custom_start").alias("_cs"),
                           parse_user_date("custom_end").alias("_ce"),
                           parse_iso_date("compare_start").alias("_ks"), parse_iso_date("compare_end").alias("_ke"))


def date_presets(requests: DataFrame) -> DataFrame:
    r = resolve_preset("preset", "as_of_date", "_cs", "_ce")
    return _parsed(requests).select("request_id", *[v.alias(k) for k, v in r.items()])


def timed_periods(requests: DataFrame) -> DataFrame:
    """Every request with its time, filters and resolved period."""
    p = resolve_preset("preset", "as_of_date", "_cs", "_ce")
    return _parsed(requests).select("request_id", "requested_at", "campaign_filter", "channel_filter",
                                    p["StartDate"].alias("StartDate"), p["EndDate"].alias("EndDate"))


def request_periods(requests: DataFrame) -> DataFrame:
    """request_id, filters and both resolved periods of every request (computed in two steps)."""
    p = resolve_preset("preset", "as_of_date", "_cs", "_ce")
    base = _parsed(requests).select("request_id", "campaign_filter", "channel_filter", "comparison", "_ks", "_ke",
                                    p["StartDate"].alias("StartDate"), p["EndDate"].alias("EndDate"))
    c = comparison_range("comparison", "StartDate", "EndDate", "_ks", "_ke")
    return base.select("request_id", "campaign_filter", "channel_filter", "StartDate", "EndDate",
                       *[v.alias(k) for k, v in c.items()])


def comparison_ranges(requests: DataFrame) -> DataFrame:
    out = request_periods(requests)
    same = (F.col("CompareStart").isNotNull() & F.col("CompareEnd").isNotNull()
            & (days_between("CompareStart", "CompareEnd") == days_between("StartDate", "EndDate")))
    return out.select("request_id", "CompareStart", "CompareEnd", F.coalesce(same, F.lit(False)).alias("SameLength"))


KEY = ["_level", "_campaign", "_channel"]  # what a request filters by, and the values
TOTALS = {"Spend": "Spend", "Revenue": "ConversionValue", "Conversions": "Conversions"}


def daily_totals(fact: DataFrame) -> DataFrame:
    """Totals in whole millionths per ``KEY`` and Date: of all rows, per campaign, per channel and per both."""
    per_day = fact.groupBy("Date", "Campaign", "Channel").agg(
        *[F.sum(F.round(F.col(measure) * 1e6).cast("long")).alias(name) for name, measure in TOTALS.items()])
    none, campaign, channel = F.lit(""), F.col("Campaign"), F.col("Channel")
    levels = F.array(*[F.struct(*[c.alias(name) for c, name in zip((F.lit(level), *values), KEY)]) for level, values in enumerate(
        [(none, none), (campaign, none), (none, channel), (campaign, channel)])])
    return (per_day.select("Date", *TOTALS, F.inline(levels)).groupBy(*KEY, "Date")
            .agg(*[F.sum(name).alias(name) for name in TOTALS]))


def filtered_period_totals(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Spend, Revenue, Conversions and distinct data days per (request_id, Period).

    ``periods`` has request_id, Period, Start, End, campaign_filter, channel_filter.  A period's
    totals are the difference of two running totals, those up to its last day and those up to the
    day before it, so each filter value of a request costs two lookups however long the period is.
    Sums are exact in millionths.  Data days are bits of 64-day words: those of several filter
    values are joined before they are counted.
    """
    has_c = F.size(F.coalesce("campaign_filter", F.array())) > 0
    has_h = F.size(F.coalesce("channel_filter", F.array())) > 0
    chosen = (periods.filter(F.col("Start").isNotNull() & F.col("End").isNotNull())
              .select("*", F.explode(F.when(has_c, F.array_distinct("campaign_filter")).otherwise(F.array(F.lit("")))).alias("_campaign"))
              .select("request_id", "Period", "Start", "End", (has_c.cast("int") + 2 * has_h.cast("int")).alias("_level"), "_campaign",
                      F.explode(F.when(has_h, F.array_distinct("channel_filter")).otherwise(F.array(F.lit("")))).alias("_channel")))
    daily = cut_lineage(daily_totals(fact), "daily-totals")  # read for the sums and for the data days

    bounds = chosen.select("request_id", "Period", *KEY, F.inline(F.array(
        F.struct(F.col("End").alias("Date"), F.lit(1).alias("_sign")), F.struct(F.date_sub("Start", 1).alias("Date"), F.lit(-1).alias("_sign")))))
    asked = bounds.select(*KEY, "Date").distinct().select("*", *[F.lit(0).cast("long").alias(name) for name in TOTALS])
    # A window holds the days of one filter value, which the calendar bounds.
    until = Window.partitionBy(*KEY).orderBy("Date")
    running = daily.unionByName(asked).select(*KEY, "Date", *[F.sum(name).over(until).alias(name) for name in TOTALS]).distinct()
    sums = bounds.join(running, [*KEY, "Date"]).groupBy("request_id", "Period").agg(
        *[(F.sum(F.col("_sign") * F.col(name)) / 1e6).alias(name) for name in TOTALS])

    words = daily.withColumn("_day", F.unix_date("Date")).groupBy(*KEY, F.expr("_day div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(_day, 64) as int))")).alias("_bits"))
    spans = chosen.withColumns({"_first": F.unix_date("Start"), "_last": F.unix_date("End")}).withColumn(
        "_word", F.explode(F.expr("sequence(_first div 64, _last div 64)")))
    inside = F.expr("""shiftleft(shiftrightunsigned(-1L, cast(63 - least(_last - 64 * _word, 63) + greatest(_first - 64 * _word, 0) as int)),
                                 cast(greatest(_first - 64 * _word, 0) as int))""")
    days = (spans.join(words, [*KEY, "_word"]).groupBy("request_id", "Period", "_word")
            .agg(F.bit_or(F.col("_bits").bitwiseAND(inside)).alias("_bits"))
            .groupBy("request_id", "Period").agg(F.sum(F.bit_count("_bits")).alias("DataDays")))
    return sums.join(days, ["request_id", "Period"], "left")


def request_period_kpis(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Weighted KPIs of every request's filtered period and comparison period, coverage-gated.

    The resolved periods (one row per request) are checkpointed first: the preset
    rules are long expressions, and materialising them keeps the later stages small
    enough for whole-stage code generation.
    """
    rp = cut_lineage(request_periods(requests))
    cur = rp.select("request_id", F.lit("cur").alias("Period"), F.col("StartDate").alias("Start"),
                    F.col("EndDate").alias("End"), "campaign_filter", "channel_filter")
    prev = rp.select("request_id", F.lit("prev").alias("Period"), F.col("CompareStart").alias("Start"),
                     F.col("CompareEnd").alias("End"), "campaign_filter", "channel_filter")
    totals = filtered_period_totals(fact, cur.unionByName(prev))
    is_cur, is_prev = F.col("Period") == "cur", F.col("Period") == "prev"
    wide = totals.groupBy("request_id").agg(
        *[F.max(F.when(is_cur, F.col(c))).alias(c) for c in ["Spend", "Revenue", "Conversions", "DataDays"]],
        *[F.max(F.when(is_prev, F.col(c))).alias(f"_p{c}") for c in ["Spend", "Revenue", "Conversions", "DataDays"]])
    j = rp.join(wide, "request_id", "left")
    has_prev = F.col("CompareStart").isNotNull() & F.col("CompareEnd").isNotNull()

    def cov(days, s, e):
        return F.least(F.greatest(F.coalesce(F.col(days), F.lit(0)) / days_between(s, e), F.lit(0.0)),
                       F.lit(1.0))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    out = j.select(
        "request_id",
        z("Spend").alias("Spend"), z("Revenue").alias("Revenue"), z("Conversions").alias("Conversions"),
        ratio(z("Revenue"), z("Spend")).alias("ROAS"),
        cov("DataDays", "StartDate", "EndDate").alias("Coverage"),
        F.when(has_prev, z("_pSpend")).alias("PrevSpend"),
        F.when(has_prev, z("_pRevenue")).alias("PrevRevenue"),
        F.when(has_prev, z("_pConversions")).alias("PrevConversions"),
        F.when(has_prev, ratio(z("_pRevenue"), z("_pSpend"))).alias("PrevROAS"),
        F.when(has_prev, cov("_pDataDays", "CompareStart", "CompareEnd")).alias("PrevCoverage"),
    )
    gate = (F.col("Coverage") >= COVERAGE_THRESHOLD) & (F.col("PrevCoverage") >= COVERAGE_THRESHOLD)
    return out.select(
        "*",
        F.when(gate, pct_change("Spend", "PrevSpend")).alias("SpendChangePct"),
        F.when(gate, pct_change("Revenue", "PrevRevenue")).alias("RevenueChangePct"),
        F.when(gate, pct_change("ROAS", "PrevROAS")).alias("ROASChangePct"),
    )


# --- Portfolio totals and trend ---------------------------------------------------------

def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(
        F.sum("Spend").alias("Spend"), F.sum("ConversionValue").alias("Revenue"),
        F.sum("Conversions").alias("Conversions"), F.sum("Clicks").alias("Clicks"),
        F.sum("Impressions").alias("Impressions"))
    return g.withColumn("Profit", F.col("Revenue") - F.col("Spend"))


def kpi_totals(fact: DataFrame) -> DataFrame:
    t = _totals(fact, [])
    return t.select("Spend", "Revenue", "Conversions", "Profit", "Clicks", "Impressions",
                    ratio("Revenue", "Spend").alias("ROAS"), ratio("Spend", "Conversions").alias("CPA"),
                    ratio("Conversions", "Clicks").alias("ConversionRate"),
                    ratio("Clicks", "Impressions").alias("CTR"))


def daily_trend(fact: DataFrame) -> DataFrame:
    """Daily portfolio totals with moving means over the present dates.

    The moving windows run over the per-day aggregate (one row per calendar day), so
    the single ordered window partition holds days, not fact rows.
    """
    d = _totals(fact, ["Date"]).select(
        "Date", "Spend", "Revenue", "Conversions", "Clicks", "Impressions", "Profit",
        ratio("Revenue", "Spend").alias("ROAS"), ratio("Spend", "Conversions").alias("CPA"),
        ratio("Conversions", "Clicks").alias("ConversionRate"), ratio("Clicks", "Impressions").alias("CTR"))
    w7 = Window.orderBy("Date").rowsBetween(-6, 0)
    w30 = Window.orderBy("Date").rowsBetween(-29, 0)

    def wroas(w):
        s = F.sum("Spend").over(w)
        return F.when(s > 0, F.sum("Revenue").over(w) / s).otherwise(0.0)

    return d.select("*",
                    F.avg("Revenue").over(w7).alias("RevenueMA7"), F.avg("Spend").over(w7).alias("SpendMA7"),
                    F.avg("Revenue").over(w30).alias("RevenueMA30"), F.avg("Spend").over(w30).alias("SpendMA30"),
                    wroas(w7).alias("ROASMA7"), wroas(w30).alias("ROASMA30"))


# --- Campaign tables --------------------------------------------------------------------

def campaign_aggregate(fact: DataFrame, target: float = DEFAULT_ROAS_TARGET) -> DataFrame:
    """Per campaign name: totals, dominant channel and category by spend, ratios, status."""
    sums = {"Spend": "Spend", "Revenue": "ConversionValue", "Conversions": "Conversions", "Clicks": "Clicks", "Impressions": "Impressions"}
    # One pass sums by channel and by category; the next finds the leaders of both and the totals.
    parts = fact.groupingSets([["Campaign", "Channel"], ["Campaign", "Category"]], "Campaign", "Channel", "Category").agg(
        F.grouping("Category").alias("_by_channel"), *[F.sum(measure).alias(name) for name, measure in sums.items()])
    of = lambda by_channel, value: F.when(F.col("_by_channel") == by_channel, value)
    leader = lambda dim, by_channel: F.min(of(by_channel, F.struct((-F.col("Spend")).alias("s"), F.col(dim).alias("v"))))["v"]
    j = parts.groupBy("Campaign").agg(*[F.sum(of(1, F.col(name))).alias(name) for name in sums],
                                      leader("Channel", 1).alias("Channel"), leader("Category", 0).alias("Category"))
    j = j.withColumns({
        "Profit": F.col("Revenue") - F.col("Spend"),
        "ROAS": ratio("Revenue", "Spend"), "CPA": ratio("Spend", "Conversions"),
        "CTR": ratio("Clicks", "Impressions"),
    })
    return j.select("Campaign", "Spend", "Revenue", "Conversions", "Clicks", "Impressions", "Profit",
                    "Channel", "Category", "ROAS", "CPA", "CTR",
                    (F.col("ROAS") - target).alias("ROASGap"),
                    roas_status("ROAS", target, strict_above=True).alias("TargetStatus"))


def campaign_comparison(fact: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    """Campaign totals of the current period next to the comparison period, coverage-gated.

    Both periods are summed in one pass over their rows.
    """
    bounds = [tuple(map(_d, sorted(period))) for period in (current, previous)]
    is_cur, is_prev = (F.col("Date").between(*b) for b in bounds)
    rows = fact.filter(is_cur | is_prev)
    sums = [F.sum(F.when(inside, F.col(c))).alias(name + label) for inside, name in ((is_cur, ""), (is_prev, "Previous"))
            for c, label in (("Spend", "Spend"), ("ConversionValue", "Revenue"))]
    totals = rows.groupBy("Campaign").agg(F.count_if(is_cur).alias("_n"), *sums).filter(F.col("_n") > 0)
    covered = [F.count_if(inside) / days_between(*b) >= COVERAGE_THRESHOLD for inside, b in zip((is_cur, is_prev), bounds)]
    gate = rows.select("Date").distinct().agg((covered[0] & covered[1]).alias("_ok"))
    j = totals.crossJoin(F.broadcast(gate))  # one row

    def gated(column) -> F.Column:
        return F.when(F.col("_ok"), column)

    return j.select("Campaign", "Spend", "Revenue", ratio("Revenue", "Spend").alias("ROAS"),
                    gated(F.col("PreviousSpend")).alias("PreviousSpend"),
                    gated(F.col("PreviousRevenue")).alias("PreviousRevenue"),
                    gated(F.when(F.col("PreviousSpend").isNotNull(), ratio("PreviousRevenue", "PreviousSpend")))
                    .alias("PreviousROAS"),
                    gated(pct_change("Spend", "PreviousSpend")).alias("SpendChangePct"),
                    gated(pct_change("Revenue", "PreviousRevenue")).alias("RevenueChangePct"))


def data_coverage(fact: DataFrame, start, end, today) -> DataFrame:
    """Data bounds, distinct days, coverage of a selected period and data age, one row."""
    s, e, t = _d(start), _d(end), _d(today)
    lo, hi = F.least(s, e), F.greatest(s, e)
    inside = F.col("Date").between(lo, hi)
    sel_days = days_between(lo, hi)
    a = fact.agg(F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate"),
                 F.countDistinct("Date").alias("DataDays"),
                 F.countDistinct(F.when(inside, F.col("Date"))).alias("AvailableDays"))
    return a.select("FirstDate", "LastDate", "DataDays", sel_days.cast("long").alias("SelectedDays"),
                    "AvailableDays",
                    F.least(F.greatest(F.col("AvailableDays") / sel_days, F.lit(0.0)), F.lit(1.0)).alias("Coverage"),
                    (F.least(F.greatest(F.col("AvailableDays") / sel_days, F.lit(0.0)), F.lit(1.0))
                     >= COVERAGE_THRESHOLD).alias("Sufficient"),
                    F.greatest(F.datediff(t, F.col("LastDate")), F.lit(0)).cast("long").alias("DataAgeDays"))


def campaign_period_comparison(fact: DataFrame, current: tuple, previous: tuple) -> DataFrame:
    """Per (CampaignId, Campaign) active in the current period: both periods' totals and changes.

    One pass with conditional sums, so both periods share a single shuffle.
    """
    cs, ce = _d(current[0]), _d(current[1])
    ps, pe = _d(previous[0]), _d(previous[1])
    is_cur = F.col("Date").between(cs, ce)
    is_prev = F.col("Date").between(ps, pe)
    rows = fact.filter(is_cur | is_prev)

    def csum(cond, c):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0.0))

    g = rows.groupBy("CampaignId", "Campaign").agg(
        F.count_if(is_cur).alias("_n"),
        csum(is_cur, "Spend").alias("CurrentSpend"), csum(is_cur, "Conversions").alias("CurrentConversions"),
        csum(is_cur, "ConversionValue").alias("CurrentRevenue"),
        csum(is_prev, "Spend").alias("PreviousSpend"), csum(is_prev, "Conversions").alias("PreviousConversions"),
        csum(is_prev, "ConversionValue").alias("PreviousRevenue"))
    g = g.filter(F.col("_n") > 0)
    return g.select("CampaignId", "Campaign", "CurrentSpend", "CurrentConversions", "CurrentRevenue",
                    ratio("CurrentRevenue", "CurrentSpend").alias("CurrentROAS"),
                    "PreviousSpend", "PreviousConversions", "PreviousRevenue",
                    ratio("PreviousRevenue", "PreviousSpend").alias("PreviousROAS"),
                    pct_change("CurrentSpend", "PreviousSpend", 0.0).alias("SpendChangePct"),
                    pct_change("CurrentRevenue", "PreviousRevenue", 0.0).alias("RevenueChangePct"))


def campaign_top_lists(aggregate: DataFrame, target: float = DEFAULT_ROAS_TARGET, n: int = 5) -> DataFrame:
    """Top opportunity (ROAS >= target) and risk (ROAS < target) campaigns among those with spend."""
    active = aggregate.filter(F.col("Spend") > 0)
    cols = ["Campaign", "Spend", "Revenue", "Profit", "ROAS"]
    by_gap = [F.asc("ROASGap"), F.desc("Spend"), F.asc("Campaign")]
    opp = (active.filter(F.col("ROAS") >= target)
           .orderBy(F.desc("Profit"), F.desc("Revenue"), F.desc("ROAS"), F.asc("Campaign")).limit(n))
    risk = (active.filter(F.col("ROAS") < target)
            .orderBy(*by_gap).limit(n))

    def ranked(df, name, order):
        w = Window.orderBy(*order)  # over at most n rows
        return df.select(F.lit(name).alias("List"), F.row_number().over(w).alias("Rank"), *cols)

    return ranked(opp, "opportunity", [F.desc("Profit"), F.desc("Revenue"), F.desc("ROAS"), F.asc("Campaign")]
                  ).unionByName(ranked(risk, "risk", by_gap))


def apply_dimension_filters(df: DataFrame, campaigns=(), categories=(), channels=()) -> DataFrame:
    """Keep rows whose Campaign, Category and Channel are in the given lists; an empty list keeps all."""
    for column, values in (("Campaign", campaigns), ("Category", categories), ("Channel", channels)):
        if values:
            df = df.filter(F.col(column).isin(*values))
    return df
