"""Operator tests on small frames built here (made-up rows, including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from budgetlens.functions.columns import adgroup_category, adgroup_product, campaign_type, kpi_columns
from budgetlens.operators import calendar, decisions, periods, planning, reports, scenarios
from budgetlens.sources import ads_fact
from budgetlens.sources.holidays import holiday_calendar
from budgetlens.sources.web_analytics import web_analytics_load
from budgetlens import schemas

D = dt.date
TS = dt.datetime


def ad_row(fetched, day, cid, name, ch, agid, agname, imp, clk, conv, val, micros):
    return (fetched, day, cid, name, ch, agid, agname, imp, clk, conv, val, micros)


def fact_frame(spark, rows):
    """rows: (Date, CampaignId, AdGroupId, Spend, Clicks, Conversions, ConversionValue)."""
    return spark.createDataFrame(
        [(d, c, a, "C%d" % c, "SEARCH", "Cat | Prod", 10 * clk, clk, float(conv), float(val), float(sp),
          "Cat", "Prod", "Generic") for d, c, a, sp, clk, conv, val in rows],
        "Date date, CampaignId long, AdGroupId long, Campaign string, Channel string, AdGroup string, "
        "Impressions long, Clicks long, Conversions double, ConversionValue double, Spend double, "
        "Category string, ProductGroup string, CampaignType string")


def test_kpis_from_sums_and_zero_denominators(spark):
    df = spark.createDataFrame([(1000, 100, 200.0, 10.0, 1000.0), (0, 0, 0.0, 0.0, 0.0)],
                               "Impressions long, Clicks long, Spend double, Conversions double, "
                               "ConversionValue double")
    rows = df.select(*[v.alias(k) for k, v in kpi_columns().items()]).collect()
    assert tuple(rows[0]) == pytest.approx((0.1, 2.0, 0.1, 20.0, 5.0, 800.0))
    assert tuple(rows[1]) == (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_adgroup_split_rules(spark):
    names = ["  Outdoor|Tents | DE ", "Blenders Kitchen", "   ", "Pets | Dog | Beds", "Solo"]
    df = spark.createDataFrame([(n,) for n in names], "AdGroup string")
    got = {r[0]: (r[1], r[2]) for r in df.select("AdGroup", adgroup_category("AdGroup"),
                                                 adgroup_product("AdGroup")).collect()}
    assert got["  Outdoor|Tents | DE "] == ("Outdoor", "Tents | DE")
    assert got["Blenders Kitchen"] == ("Blenders", "Blenders Kitchen")
    assert got["   "] == ("UNKNOWN", "UNKNOWN")
    assert got["Pets | Dog | Beds"] == ("Pets", "Dog | Beds")
    assert got["Solo"] == ("Solo", "Solo")


def test_campaign_type_first_match_and_substrings(spark):
    names = {"Brand Shopping": "Brand", "Display Remarketing": "Shopping", "PMax Lighting": "Performance Max",
             "ALIŞVERIŞ x": "Generic", "alışveriş kampanyası": "Shopping", "Video Reach": "Generic"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", campaign_type("n")).collect())
    assert got == names


def test_fact_load_latest_fetch_wins_and_cleaning(spark):
    rows = [
        ad_row(TS(2025, 1, 2), "2025-01-01", 1, "Brand A", "SEARCH", 10, "Cat | P", 100, 10, 1.0, 50.0, 5_000_000),
        ad_row(TS(2025, 3, 1), "2025-01-01", 1, "Brand A", "SEARCH", 10, "Cat | P", 200, 20, 2.0, 80.0, 7_000_000),
        ad_row(TS(2025, 3, 1), "2025-01-01", 1, "Brand A", "SEARCH", 10, "Cat | P", 200, 20, 2.0, 80.0, 7_000_000),
        ad_row(TS(2025, 1, 3), "2025-02-30", 1, "Brand A", "SEARCH", 10, "Cat | P", 1, 1, 1.0, 1.0, 1),
        ad_row(TS(2025, 1, 3), "20250102", 1, "Brand A", "SEARCH", 10, "Cat | P", 1, 1, 1.0, 1.0, 1),
        ad_row(TS(2025, 1, 3), "2025-01-02", None, "", None, None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, schemas.AD_ROWS)
    fact = {(r.Date, r.CampaignId, r.AdGroupId): r for r in ads_fact.ads_fact_load(raw).collect()}
    assert set(fact) == {(D(2025, 1, 1), 1, 10), (D(2025, 1, 2), 0, 0)}
    first = fact[(D(2025, 1, 1), 1, 10)]
    assert (first.Impressions, first.Spend, first.CampaignType) == (200, 7.0, "Brand")
    blank = fact[(D(2025, 1, 2), 0, 0)]
    assert (blank.Campaign, blank.Channel, blank.AdGroup, blank.Impressions, blank.Spend) == (
        "UNKNOWN", "UNKNOWN", "UNKNOWN", 0, 0.0)
    assert ads_fact.quarantine_ad_rows(raw).count() == 2
    quality = dict(ads_fact.ad_rows_quality(raw).collect())
    assert quality == {"invalid_date": 2, "missing_campaign_id": 1, "missing_ad_group_id": 1,
                       "missing_campaign_name": 1, "missing_measure": 1, "repeated_row": 1, "superseded": 1}


def test_upsert_laws(spark):
    old = ad_row(TS(2025, 1, 2), "2025-01-01", 1, "A", "SEARCH", 10, "C | P", 100, 10, 1.0, 50.0, 5_000_000)
    new = ad_row(TS(2025, 2, 2), "2025-01-01", 1, "A", "SEARCH", 10, "C | P", 300, 30, 3.0, 90.0, 9_000_000)
    stale = ad_row(TS(2024, 12, 31), "2025-01-01", 1, "A", "SEARCH", 10, "C | P", 1, 1, 1.0, 1.0, 1)
    added = ad_row(TS(2025, 2, 2), "2025-01-05", 1, "A", "SEARCH", 11, "C | P", 7, 1, 0.0, 0.0, 0)
    df = lambda rs: spark.createDataFrame(rs, schemas.AD_ROWS)
    stored = ads_fact.ads_fact_with_fetch_time(df([old]))
    merged = ads_fact.ads_fact_upsert(stored, df([new, stale, added]))
    assert sorted(r.Impressions for r in merged.collect()) == [7, 300]
    again = ads_fact.ads_fact_upsert(merged, df([new, stale, added]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    full = ads_fact.ads_fact_with_fetch_time(df([old, new, stale, added]))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, merged.collect()))


def test_holiday_dimension_and_calendar_context(spark):
    hol = spark.createDataFrame([(D(2026, 1, 1), "New Year", "fixed", 1), (D(2026, 1, 1), "Other", "fixed", 0),
                                 (D(2026, 3, 20), "Feast", "movable", 2), (D(2026, 3, 20), "Feast", "movable", 2)],
                                schemas.HOLIDAYS)
    dim = holiday_calendar(hol)
    assert sorted(map(tuple, dim.collect())) == [(D(2026, 1, 1), "New Year"), (D(2026, 3, 20), "Feast")]
    dates = spark.createDataFrame([(D(2026, 1, 1),), (D(2026, 3, 18),), (D(2026, 7, 1),), (D(2026, 1, 2),),
                                   (D(2026, 3, 13),)], "Date date")
    cal = {r.Date: r for r in calendar.calendar_features(dates, dim).collect()}
    ny = cal[D(2026, 1, 1)]
    assert (ny.IsHoliday, ny.HolidayName, ny.Season, ny.DayOfWeek) == (1, "New Year", "Winter", 3)
    assert ny.ExpectedROASMultiplier == pytest.approx(1.20 * 1.15)
    pre = cal[D(2026, 3, 18)]
    assert (pre.IsPreHoliday, pre.DaysToHoliday, pre.Season) == (1, 2, "Spring")
    assert pre.ExpectedROASMultiplier == pytest.approx(1.20 * 1.05)
    assert cal[D(2026, 3, 13)].DaysToHoliday == 7
    post = cal[D(2026, 1, 2)]
    assert (post.IsPostHoliday, post.DaysAfterHoliday) == (1, 1)
    assert post.ExpectedROASMultiplier == pytest.approx(0.95 * 1.15)
    assert cal[D(2026, 7, 1)].ExpectedROASMultiplier == pytest.approx(0.95)


def test_action_examples_and_spike_and_clamp(spark):
    best = spark.createDataFrame([(1, 100.0, 120.0, 4.0, 10.0), (2, 100.0, 70.0, 2.0, 5.0),
                                  (3, 100.0, 100.0, 3.0, 8.0), (4, 0.0, 50.0, 2.0, 0.0),
                                  (5, 100.0, 160.0, 1.0, 1.0)],
                                 "CampaignId long, CurrentSpend double, ScenarioSpend double, "
                                 "PredictedROAS double, PredictedConversions double")
    actions = decisions.budget_actions(best)
    got = dict(actions.select("CampaignId", "RecommendedAction").collect())
    assert got == {1: "Increase Budget", 2: "Reduce Budget", 3: "Maintain", 4: "Review",
                   5: "Increase Budget With ROAS Risk"}
    spikes = dict(decisions.budget_spike_flag(actions).select("CampaignId", "BudgetSpike").collect())
    assert (spikes[5], spikes[1], spikes[4]) == (True, False, False)
    clamp = {r.CampaignId: r for r in decisions.budget_clamp(actions).collect()}
    assert (clamp[5].GuardedBudget, clamp[5].BudgetGuardrailApplied) == (150.0, True)
    assert (clamp[4].GuardedBudget, clamp[1].BudgetGuardrailApplied) == (0.0, False)


def test_guardrail_on_low_confidence(spark):
    actions = spark.createDataFrame(
        [(1, 100.0, 120.0, 4.0, 10.0, "Increase Budget"), (2, 100.0, 140.0, 4.0, 10.0, "Increase Budget"),
         (3, 0.0, 10.0, 4.0, 10.0, "Review"), (4, 100.0, 80.0, 2.0, 0.0, "Reduce Budget"),
         (5, 100.0, 120.0, 4.0, 10.0, "Increase Budget")],
        "CampaignId long, CurrentSpend double, RecommendedBudget double, PredictedROAS double, "
        "PredictedConversions double, RecommendedAction string")
    conf = spark.createDataFrame([(1, "Low"), (2, "Low"), (3, "Low"), (4, "Low"), (5, "High")],
                                 "CampaignId long, ConfidenceLevel string")
    got = {r.CampaignId: r for r in decisions.confidence_guardrail(actions, conf).collect()}
    assert got[1].RecommendedAction == "Increase Budget"
    assert got[2].RecommendedAction == "Maintain"
    assert got[3].RecommendedAction == "Review"
    assert got[4].RecommendedAction == "Pause / Review"
    assert (got[5].RecommendedAction, got[5].GuardrailApplied) == ("Increase Budget", False)


def test_portfolio_allocation_keeps_the_total(spark):
    recs = spark.createDataFrame([(1, 100.0, 150.0), (2, 200.0, 150.0)],
                                 "CampaignId long, CurrentSpend double, RecommendedBudget double")
    got = dict(decisions.portfolio_allocation(recs).select("CampaignId", "OptimizedPortfolioBudget").collect())
    assert got == {1: 150.0, 2: 150.0}
    thirds = spark.createDataFrame([(i, 33.34, 1.0) for i in range(1, 4)] + [(4, 0.0, 0.0)],
                                   "CampaignId long, CurrentSpend double, RecommendedBudget double")
    alloc = decisions.portfolio_allocation(thirds).collect()
    assert round(sum(r.OptimizedPortfolioBudget for r in alloc), 2) == round(3 * 33.34, 2)


def test_presets_and_comparisons(spark):
    today = D(2026, 7, 29)
    req = spark.createDataFrame(
        [(1, today, "yesterday", None, None, "previous_period"), (2, today, "this_week", None, None, "previous_year"),
         (3, today, "last_week", None, None, None), (4, today, "custom_range", "31.03.2026", "2026-03-01",
                                                       "previous_month"),
         (5, today, " today", None, None, "previous_quarter"), (6, D(2024, 3, 5), "this_month", None, None,
                                                                 "previous_year_ytd")],
        "request_id long, as_of_date date, preset string, custom_start string, custom_end string, comparison string")
    req = req.withColumns({"compare_start": F.lit(None).cast("string"), "compare_end": F.lit(None).cast("string"),
                           "campaign_filter": F.array().cast("array<string>"),
                           "channel_filter": F.array().cast("array<string>")})
    p = {r.request_id: r for r in periods.date_presets(req).collect()}
    assert (p[1].StartDate, p[1].EndDate) == (D(2026, 7, 28), D(2026, 7, 28))
    assert (p[2].StartDate, p[2].EndDate) == (D(2026, 7, 27), today)
    assert (p[3].StartDate, p[3].EndDate) == (D(2026, 7, 20), D(2026, 7, 26))
    assert (p[4].StartDate, p[4].EndDate, p[4].IsFallback) == (D(2026, 3, 1), D(2026, 3, 31), False)
    assert (p[5].StartDate, p[5].IsFallback) == (D(2026, 6, 30), True)
    c = {r.request_id: r for r in periods.comparison_ranges(req).collect()}
    assert (c[1].CompareStart, c[1].CompareEnd, c[1].SameLength) == (D(2026, 7, 27), D(2026, 7, 27), True)
    assert (c[3].CompareStart, c[3].SameLength) == (None, False)
    assert (c[4].CompareStart, c[4].CompareEnd) == (D(2026, 2, 1), D(2026, 2, 28))
    assert (c[6].CompareStart, c[6].CompareEnd) == (D(2023, 3, 1), D(2023, 3, 5))


def test_interpolation_equals_curve_at_knots_and_clamps(spark):
    scen = spark.createDataFrame(
        [(1, f, 100.0 * f, 10.0 * f, 300.0 * f) for f in (0.5, 1.0, 1.5)],
        "CampaignId long, ScenarioFactor double, ScenarioSpend double, PredictedConversions double, "
        "PredictedRevenue double")
    plan = spark.createDataFrame([(1, 1, 100.0), (2, 1, 125.0), (3, 1, 1000.0), (4, 1, 0.0), (5, 9, 50.0)],
                                 "request_id long, CampaignId long, PlannedBudget double")
    got = {r.request_id: r for r in planning.plan_interpolation(plan, planning.scenario_curves(scen)).collect()}
    assert (got[1].PlannedRevenue, got[1].PlannedConversions, got[1].OutsideRange) == (300.0, 10.0, False)
    assert got[2].PlannedRevenue == pytest.approx(375.0)
    assert (got[3].PlannedRevenue, got[3].OutsideRange) == (450.0, True)
    assert (got[4].PlannedRevenue, got[4].PlannedROAS) == (0.0, 0.0)
    assert (got[5].PlannedRevenue, got[5].OutsideRange) == (0.0, False)


def test_naive_grid_zero_spend_predicts_zero(spark):
    rows = [(D(2026, 1, 1), 1, 5, 0.0, 0, 0, 0), (D(2026, 1, 2), 2, 6, 10.0, 1, 1, 30)]
    grid = scenarios.naive_budget_scenarios(fact_frame(spark, rows)).collect()
    assert all(r.PredictedRevenue == 0 for r in grid if r.CampaignId == 1)
    assert len(grid) == 10
    best = {r.CampaignId: r for r in scenarios.best_scenario(scenarios.naive_budget_scenarios(
        fact_frame(spark, rows))).collect()}
    assert best[1].ScenarioFactor == 0.5  # all scores tie at 0: lowest factor


def test_web_analytics_dirty_text(spark):
    raw = spark.createDataFrame(
        [(1, "20260115", " Brand ", "google / cpc", "100", "80", "60", "10", "1000.5"),
         (2, "20260115", "Brand", "google / cpc", "NaN", "-", "", None, "1"),
         (1, "20260115", "(NOT SET)", None, "5", "5", "5", "0", "0"),
         (1, "2026-01-15", "X", "y", "1", "1", "1", "1", "1")], schemas.WEB_ROWS)
    got = {(r.Campaign, r.SourceMedium): r for r in web_analytics_load(raw).collect()}
    assert set(got) == {("Brand", "google / cpc"), ("UNKNOWN", "UNKNOWN")}
    b = got[("Brand", "google / cpc")]
    assert (b.Sessions, b.PurchaseRevenue, b.GA4ConversionRate) == (100.0, 1001.5, 0.1)


def test_reports_drop_nothing_and_label_zero_activity(spark):
    rows = [(D(2026, 1, 1), 1, 5, 10.0, 0, 0, 0), (D(2026, 1, 1), 2, 6, 10.0, 3, 1, 30)]
    fact = fact_frame(spark, rows).withColumn("Impressions", F.when(F.col("CampaignId") == 1, 0)
                                              .otherwise(F.col("Impressions")))
    zero = reports.zero_activity_report(fact).collect()
    assert [(r.CampaignId, r.IssueType) for r in zero] == [(1, "Zero Impressions")]


def test_stored_fact_upsert_with_buckets_rewrites_only_touched_leaves(spark):
    from budgetlens.session import new_work_dir
    from budgetlens.sources.ads_fact import read_stored_fact

    def rows(*rs):
        return spark.createDataFrame(list(rs), schemas.AD_ROWS)

    base = [ad_row(TS(2025, 1, 2), f"2025-01-0{d}", 1, "A", "SEARCH", ag, "C | P", 10 * ag, 1, 1.0, 5.0, 1_000_000)
            for d in (1, 2) for ag in (10, 11, 12, 13)]
    late = ad_row(TS(2025, 6, 1), "2025-01-01", 1, "A", "SEARCH", 12, "C | P", 999, 9, 9.0, 9.0, 9_000_000)
    stale = ad_row(TS(2024, 1, 1), "2025-01-02", 1, "A", "SEARCH", 10, "C | P", 1, 1, 1.0, 1.0, 1)
    path = new_work_dir(spark, "test-bucketed-fact")
    ads_fact.upsert_into_stored_fact(spark, path, rows(*base), buckets=4)
    ads_fact.upsert_into_stored_fact(spark, path, rows(late, stale), buckets=4)
    ads_fact.upsert_into_stored_fact(spark, path, rows(late, stale), buckets=4)
    got = sorted(tuple(r) for r in read_stored_fact(spark, path).collect())
    want = sorted(tuple(r) for r in ads_fact.ads_fact_load(rows(*base, late, stale)).collect())
    assert got == want and len(got) == 8


def test_ranked_within_equals_ordered_numbering(spark):
    from budgetlens.operators.ordering import ranked_within

    vals = [("a", f"v{i:03d}") for i in range(50)] + [("b", "ÿ"), ("b", "Z"), ("b", " z"), ("c", "x")]
    df = spark.createDataFrame(vals, "g string, v string")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    got = {(r.g, r.v): r.Position for r in ranked_within(df, "g", "v", partitions=5).collect()}
    spark.conf.unset("spark.sql.exchange.reuse")
    want = {}
    for g in {g for g, _ in vals}:
        for i, v in enumerate(sorted((v for gg, v in vals if gg == g), key=lambda s: s.encode()), start=1):
            want[(g, v)] = i
    assert got == want


def test_reports_read_the_ad_rows_once(spark, sf001):
    from budgetlens.plans.tables import Tables

    t = Tables(spark, sf001)
    for report in (reports.category_summary(t.fact, t.holiday_dim), reports.weekly_report(t.fact, t.holiday_dim),
                   reports.daily_report(t.fact, t.holiday_dim, "2024-01-01", "2026-06-30")):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ad_rows.parquet") == 1


def test_dimension_filters_and_confidence_from_history(spark):
    from budgetlens.operators.decisions import confidence_from_history
    from budgetlens.operators.periods import apply_dimension_filters

    rows = spark.createDataFrame([("a", "x", "1", 90, 0.6), ("a", "y", "2", 89, 0.9), ("b", "x", "1", 30, 0.29), (None, "x", "1", None, None)],
                                 "Campaign string, Category string, Channel string, h int, r double")
    assert apply_dimension_filters(rows).count() == 4
    assert apply_dimension_filters(rows, ["a", "c"], ["x"]).count() == 1 and apply_dimension_filters(rows, channels=["1"]).count() == 3
    assert [r[0] for r in rows.select(confidence_from_history("h", "r")).collect()] == ["High", "Medium", "Low", "Low"]
