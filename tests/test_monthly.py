"""Monthly recommendations, their check against the next month, spend alerts and answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetlens.operators import alerts, monthly
from budgetlens.plans import jobs, reference_sql
from budgetlens.plans.tables import Tables
from budgetlens.session import new_work_dir
from budgetlens.streaming.spend_alerts import read_alerts, renew_alerts
from tests.compare import KEYS, differences, duckdb_result

MARCH = ("2026-03-01", "2026-03-31")


def test_a_month_is_judged_as_if_alone(spark, sf001):
    whole = jobs.recommendation_history_job(spark, sf001).where(F.col("AnalysisStartDate") == MARCH[0])
    alone = jobs.Decisions(Tables(spark, sf001, periods=(MARCH,))).rows.select(*whole.columns[2:])
    assert whole.count() > 0
    assert differences(whole.drop("AnalysisStartDate", "AnalysisEndDate").toPandas(), alone.toPandas(), ["CampaignId"]) == []


def test_a_rerun_of_one_month_keeps_the_others(spark, sf001):
    target = new_work_dir(spark, "test-monthly")
    first = jobs.recommendation_history_job(spark, sf001, target, (("2026-02-01", "2026-03-31"),))
    rows = sorted(map(str, first.collect()))
    files = lambda: {(r.f, str(r.d)) for r in spark.read.parquet(f"{target}/recommendations").select(
        F.col("_metadata.file_path").alias("f"), F.col("AnalysisStartDate").alias("d")).distinct().collect()}
    before = files()
    again = jobs.recommendation_history_job(spark, sf001, target, (MARCH,))
    assert sorted(map(str, again.collect())) == rows and {day for _, day in before ^ files()} == {MARCH[0]}


def test_backtest_reads_the_curve_at_the_spend_of_the_next_month(spark, sf001):
    fact = Tables(spark, sf001, periods=(("2026-03-01", "2026-04-30"),)).fact
    curves = {}
    for r in jobs.naive_budget_scenarios_job(spark, sf001).limit(0).union(
            jobs.scenarios.naive_budget_scenarios(fact.where("month(Date) = 3"))).collect():
        curves.setdefault(r.CampaignId, []).append((r.ScenarioSpend, r.PredictedRevenue))
    actual = {r.CampaignId: r for r in fact.where("month(Date) = 4").groupBy("CampaignId").agg(
        (F.sum("Spend") / F.countDistinct("Date")).alias("s"),
        (F.sum("ConversionValue") / F.countDistinct("Date")).alias("r")).collect()}
    got = monthly.recommendation_backtest(fact).collect()
    assert {r.CampaignId for r in got} == set(curves) & set(actual) and len(got) > 0
    for r in got:
        spend, revenue = zip(*sorted(curves[r.CampaignId]))
        real = actual[r.CampaignId]
        want = np.interp(real.s, spend, revenue) if real.s > 0 else 0.0
        assert r.Month == dt.date(2026, 3, 1) and r.ActualSpend == pytest.approx(real.s)
        assert r.ExpectedRevenue == pytest.approx(want)
        assert r.ErrorPct == (pytest.approx((want - real.r) / real.r * 100) if real.r else None)


def test_requests_see_only_the_run_of_their_own_period(spark, sf001):
    rows = jobs.request_recommendations_job(spark, sf001).collect()
    assert len(rows) == Tables(spark, sf001).requests.count()
    for r in rows:
        whole_month = r.StartDate.day == 1 and (r.EndDate + dt.timedelta(1)).day == 1 and (r.EndDate - r.StartDate).days < 31
        assert whole_month or not r.PeriodMatches
        assert r.PeriodMatches == (r.Campaigns > 0)
        assert r.Campaigns == r.IncreaseCount + r.ReduceCount + r.MaintainCount + r.ReviewCount
    assert any(r.PeriodMatches for r in rows)


def test_spend_alerts_match_sql(spark, sf001):
    got = alerts.spend_alerts(alerts.daily_spend(Tables(spark, sf001).fact)).toPandas()
    assert differences(got, duckdb_result(reference_sql.SPEND_ALERTS_SQL, sf001), KEYS["live_spend_alerts"]) == []


def test_later_fetches_withdraw_alerts(spark):
    """Three made-up days; the third spends double until a later fetch corrects it."""
    from budgetlens import schemas
    from budgetlens.sources.ads_fact import upsert_into_stored_fact

    def fetched(hour, day, micros):
        return (dt.datetime(2026, 5, 9, hour), f"2026-05-0{day}", 7, "Toys", "SEARCH", 1, "Toys | Cars", 10, 1, 0.0, 0.0, micros)

    store = new_work_dir(spark, "test-alerts")
    found = []
    for number, rows in enumerate([[fetched(1, 1, 100), fetched(1, 2, 100), fetched(1, 3, 200)], [fetched(2, 3, 150)]]):
        batch = spark.createDataFrame(rows, schemas.AD_ROWS)
        for _ in range(2):  # a replayed batch changes nothing
            upsert_into_stored_fact(spark, f"{store}/fact", batch, batch_id=str(number))
            renew_alerts(batch, store)
        found.append([(r.Date.day, r.Spend, r.UsualSpend) for r in read_alerts(spark, store).collect()])
    assert found == [[(3, 0.0002, 0.0001)], []]


def test_every_question_is_answered(spark, sf001):
    rows = jobs.assistant_answers_job(spark, sf001)
    assert rows.count() == Tables(spark, sf001).questions.count()
    assert rows.where("Answer is null or Answer = '' or Campaigns is null").isEmpty()


def test_test_plan_has_a_name_and_dates_for_every_proposal(spark, sf001):
    rows = jobs.campaign_test_plan_job(spark, sf001).collect()
    last = Tables(spark, sf001).fact.agg(F.max("Date")).first()[0]
    assert rows and len({r.ProposedCampaignName for r in rows}) == len(rows)
    for r in rows:
        assert r.ProposedCampaignName.startswith("new-") and r.ProposedCampaignName.endswith("-test")
        assert (r.ProposedStartDate - last).days == 1 and (r.ProposedEndDate - last).days == 14
        assert r.HolidayDate is None or r.HolidayDate - r.LatestStartDate == dt.timedelta(14)
