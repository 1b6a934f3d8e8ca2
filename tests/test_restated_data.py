"""Jobs on data that change after the fact, and the best split of the budget."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from budgetlens import schemas
from budgetlens.operators import portfolio_optimum, report_changes, reports
from budgetlens.operators.campaign_names import campaign_name_history
from budgetlens.plans import jobs
from budgetlens.plans.tables import Tables
from budgetlens.session import new_work_dir
from budgetlens.sources.releases import Releases


def table(spark, name, rows):
    schema = schemas.BY_NAME[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def ad_row(fetched, day="2026-03-02", name="A", cost=1_000_000, group=1, campaign=7, **more):
    """A made-up fetch of one ad group's day."""
    return {"fetched_at": dt.datetime.fromisoformat(fetched), "segment_date": day, "campaign_id": campaign, "campaign_name": name,
            "channel_type": "SEARCH", "ad_group_id": group, "ad_group_name": "Shoes | Red", "cost_micros": cost, **more}


def request(number, at, campaigns=()):
    return {"request_id": number, "requested_at": dt.datetime.fromisoformat(at), "as_of_date": dt.date(2026, 3, 31), "preset": "this_month",
            "campaign_filter": list(campaigns), "channel_filter": []}


def test_stored_report_follows_its_changes(spark, data_dir):
    folder, target = f"{data_dir}/sf0.001", new_work_dir(spark, "report")
    t = Tables(spark, folder)
    changes = jobs.daily_report_changes_job(spark, folder, target)
    assert {row.Change for row in changes.collect()} >= {"added", "changed"}
    wanted = reports.daily_rows(t.fact, t.holiday_dim)

    def rows(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect())

    assert rows(Releases(spark, target).read("daily", wanted.schema)) == rows(wanted)
    report_changes.update_stored_report(spark, target, changes, t.holiday_dim)
    assert rows(Releases(spark, target).read("daily", wanted.schema)) == rows(wanted)


def test_days_that_lose_all_rows_leave_the_stored_report(spark):
    raw = table(spark, "ad_rows", [ad_row("2026-03-03"), ad_row("2026-03-09", name="B"), ad_row("2026-03-09", cost=None, day=None)])
    holidays = table(spark, "holidays", []).select(F.col("holiday_date").alias("HolidayDate"), F.col("holiday_name").alias("HolidayName"))
    changes = report_changes.daily_report_changes(raw, "2026-03-05")
    assert sorted((row.Campaign, row.Change, row.Spend) for row in changes.collect()) == [("A", "removed", None), ("B", "added", 1.0)]
    target = new_work_dir(spark, "report")
    report_changes.update_stored_report(spark, target, changes, holidays)
    report_changes.update_stored_report(spark, target, changes.filter("Change = 'removed'"), holidays)
    schema = reports.daily_rows(changes, holidays).schema
    assert [row.Campaign for row in Releases(spark, target).read("daily", schema).collect()] == ["B"]
    gone = changes.filter("Campaign = 'B'").withColumn("Change", F.lit("removed"))
    report_changes.update_stored_report(spark, target, gone, holidays)
    assert Releases(spark, target).read("daily", schema).isEmpty()


def test_returning_names_start_new_rows(spark):
    fact = spark.createDataFrame([(7, dt.date(2026, 1, day), name) for day, name in
                                  [(1, "A"), (1, "A"), (1, "B"), (3, "UNKNOWN"), (4, "A"), (6, "B"), (6, "A"), (6, "B"), (9, "A"), (9, "  ")]],
                                 "CampaignId long, Date date, Campaign string")
    got = [(r.Version, r.Campaign, r.ValidFrom.day, r.ValidTo and r.ValidTo.day) for r in campaign_name_history(fact).orderBy("Version").collect()]
    assert got == [(1, "A", 1, 5), (2, "B", 6, 8), (3, "A", 9, None)]


@pytest.mark.parametrize("revenues", [[5.0, 30.0, 12.0, 0.0, 2.0], [0.5, 0.2, 0.0, 0.1, 0.3], [900.0] * 5])
def test_optimum_equalises_marginal_returns(spark, revenues):
    spends, factors = [4.0, 9.0, 3.0, 2.0, 1.5], (0.5, 1.0, 1.5)
    grid = [(i, f, s, r * f ** 0.8) for i, (s, r) in enumerate(zip(spends, revenues)) for f in factors] + [(9, 1.0, 0.0, 0.0)]
    scenarios = spark.createDataFrame(grid, "CampaignId long, ScenarioFactor double, CurrentSpend double, PredictedRevenue double")
    rows = {r.CampaignId: r for r in portfolio_optimum.portfolio_optimum(scenarios).collect()}
    assert tuple(rows.pop(9))[1:] == (0.0,) * 5
    total = sum(r.OptimalBudget for r in rows.values())
    assert total <= sum(spends) * (1 + 1e-9)
    inside = [r for r in rows.values() if 0.5 + 1e-9 < r.OptimalBudget / r.CurrentSpend < 1.5 - 1e-9]
    price = max([1.0, *(r.MarginalReturn for r in inside)])
    assert all(r.MarginalReturn == pytest.approx(price) for r in inside)
    if price > 1 + 1e-9:
        assert total == pytest.approx(sum(spends))

    def profit(budgets):
        return sum(r * (b / s) ** 0.8 - b for r, b, s in zip(revenues, budgets, spends))

    best = [rows[i].OptimalBudget for i in range(5)]
    # No shift of money between two campaigns, and no cut, brings more.
    for i in range(5):
        for j in [None, *range(5)]:
            other = list(best)
            other[i] -= 0.01
            if j is not None:
                other[j] += 0.01
            if all(0.5 * s <= b <= 1.5 * s for b, s in zip(other, spends)):
                assert profit(other) <= profit(best) + 1e-9
