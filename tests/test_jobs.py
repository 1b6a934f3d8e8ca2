"""Jobs without reference SQL: brute-force versions, round trips and stated laws."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import anonymize, decisions, scenarios
from budgetlens.plans import jobs
from budgetlens.plans.tables import Tables


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def scan_replace(text, names):
    """Plain leftmost-longest replacement, the definition the job must meet."""
    if text is None:
        return None, 0
    out, i, n = [], 0, 0
    by_len = sorted(names, key=len, reverse=True)
    while i < len(text):
        hit = next((v for v in by_len if v and text.startswith(v, i)), None)
        if hit:
            out.append(names[hit])
            i += len(hit)
            n += 1
        else:
            out.append(text[i])
            i += 1
    return "".join(out), n


def test_question_scrub_equals_plain_scan(spark, small):
    t = Tables(spark, small)
    mapping = anonymize.pseudonym_map(t.fact, t.web)
    names = {r.Value: r.Pseudonym for r in mapping.filter(F.col("Kind") == "Campaign").collect()}
    got = {r.question_id: (r.ScrubbedText, r.Replacements) for r in jobs.question_scrub_job(spark, small).collect()}
    questions = t.questions.collect()
    assert len(got) == len(questions)
    for q in questions:
        assert got[q.question_id] == scan_replace(q.question_text, names)


def test_period_publish_validates_and_promotes(spark, small):
    rows = {r.TableName: r for r in jobs.period_analysis_publish_job(spark, small).collect()}
    assert set(rows) == {"daily", "fallback"}
    assert all(r.PeriodOk and r.Published for r in rows.values())
    assert str(rows["daily"].MinDate) >= "2025-01-01" and str(rows["daily"].MaxDate) <= "2025-03-31"


def test_loading_one_day_again_leaves_the_others(spark, small):
    target = jobs.new_work_dir(spark, "test-fact")
    days = ("2025-03-01", "2025-03-05")
    first = jobs.ads_fact_load_job(spark, small, target, (days,))
    rows, before = first.count(), set(first.inputFiles())
    again = jobs.ads_fact_load_job(spark, small, target, (("2025-03-02", "2025-03-02"),))
    changed = before ^ set(again.inputFiles())
    assert again.count() == rows > 0 and {file.split("Date=")[1][:10] for file in changed} == {"2025-03-02"}


def test_class_report_structure(spark, small):
    d = jobs.Decisions(Tables(spark, small))
    report = decisions.class_report(d.classes).toPandas()
    totals = {r.Class: r.Campaigns for r in decisions.class_totals(d.classes).collect()}
    for cls, g in report.groupby("Class"):
        assert list(g.sort_values("ClassRank").ClassRank) == list(range(1, min(5, totals[cls]) + 1))
        assert (g.ClassCampaigns == totals[cls]).all()
    order = list(report.sort_values(["ClassOrder", "ClassRank"]).Class.drop_duplicates())
    assert order == [c for c in decisions.CLASS_ORDER if c in totals]


def test_texts_exist_for_every_campaign(spark, small):
    n = jobs.Decisions(Tables(spark, small)).rows.count()
    for job in (jobs.recommendation_reason_job, jobs.decision_explanation_text_job, jobs.campaign_prompt_text_job):
        df = job(spark, small)
        text_col = [c for c in df.columns if c not in ("CampaignId", "Class", "InPrompt")][0]
        assert df.count() == n and df.filter(F.col(text_col).isNull() | (F.col(text_col) == "")).count() == 0
    assert jobs.campaign_prompt_text_job(spark, small).filter("InPrompt").count() == min(10, n)
    assert jobs.portfolio_commentary_job(spark, small).count() == 1
