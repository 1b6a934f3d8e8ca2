"""Tasks that read files neither sort nor group them whole: rows are dealt to other tasks first."""

import re

import pytest
from pyspark.sql import functions as F

from budgetlens import schemas
from budgetlens.operators import periods
from budgetlens.plans import jobs
from budgetlens.sources import ads_fact

LAZY_JOBS = [
    "category_summary",
    "channel_labels",
    "daily_trend",
    "roas_target_gap",
    "kpi_features",
    "kpi_totals",
]


def steps_after_scans(df) -> list[list[str]]:
    """For every scanned file of the plan, the steps between it and the first exchange."""
    lines = [(re.search(r"[A-Za-z(*]", line).start(), line) for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if line.strip()]
    found = []
    for at, (depth, line) in enumerate(lines):
        if "FileScan" in line and "ad_rows" in line:
            steps = []
            for above, text in reversed(lines[:at]):
                if above < depth:
                    depth = above
                    if "Exchange" in text:
                        break
                    steps.append(text)
            found.append(steps)
    return found


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_fact_rows_are_dealt_before_the_latest_fetch_is_chosen(spark, sf001, name):
    scans = steps_after_scans(getattr(jobs, f"{name}_job")(spark, sf001))
    assert scans and not [step for steps in scans for step in steps if "Aggregate" in step or "Sort" in step]


def test_quality_counts_group_dealt_rows_only(spark, sf001):
    scans = steps_after_scans(ads_fact.ad_rows_quality(jobs.Tables(spark, sf001).ad_rows))
    grouped = [step for steps in scans for step in steps if "Aggregate" in step]
    assert len(scans) == 2 and all("keys=[]" in step for step in grouped)


def test_quality_counts_repeated_and_superseded_rows_of_any_date(spark):
    """Made-up rows: a repeated row with an invalid date, and a grain fetched three times, the latest twice."""
    row = lambda hour, day, clicks: (f"2025-01-02 0{hour}:00:00", day, 1, "A", "SEARCH", None, "G", 5, clicks, 1.0, 2.0, 3)
    rows = [row(1, "n/a", 1), row(1, "n/a", 1), row(1, "2025-01-01", 1), row(2, "2025-01-01", 2), row(3, "2025-01-01", 3), row(3, "2025-01-01", 4)]
    types = ", ".join(f"{f.name} {'string' if f.name == 'fetched_at' else f.dataType.simpleString()}" for f in schemas.AD_ROWS)
    raw = spark.createDataFrame(rows, types).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    counts = {r.Problem: r.Rows for r in ads_fact.ad_rows_quality(raw).collect()}
    assert (counts["repeated_row"], counts["superseded"], counts["invalid_date"]) == (1, 2, 2)


def test_request_figures_read_the_fact_once(spark, sf001, monkeypatch):
    written = []
    keep = periods.cut_lineage
    monkeypatch.setattr(periods, "cut_lineage", lambda df, *purpose: written.append(len(steps_after_scans(df))) or keep(df, *purpose))
    t = jobs.Tables(spark, sf001)
    result = periods.request_period_kpis(t.fact, t.requests)
    assert sum(written) + len(steps_after_scans(result)) == 1


def test_loading_and_merging_deal_rows_first(spark, sf001):
    raw = jobs.Tables(spark, sf001).ad_rows
    stored = ads_fact.ads_fact_with_fetch_time(raw)
    for fact in (stored, ads_fact.ads_fact_upsert(stored, raw)):
        scans = steps_after_scans(fact)
        assert scans and not [step for steps in scans for step in steps if "Aggregate" in step or "Sort" in step]


def test_versions_of_rows_are_grouped_after_dealing(spark, sf001):
    raw = jobs.Tables(spark, sf001).ad_rows
    scans = steps_after_scans(ads_fact.fact_versions(raw, lambda rows: rows.withColumn("_at", F.col("FetchedAt")), "_at"))
    assert scans and not [step for steps in scans for step in steps if "Aggregate" in step or "Sort" in step]
