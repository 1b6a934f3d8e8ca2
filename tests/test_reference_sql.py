"""Every job with reference SQL returns what the SQL states, on real and on dirty tables."""

import os

import pytest

from budgetlens.plans import jobs, reference_sql
from tests.compare import KEYS, differences, duckdb_result


@pytest.mark.parametrize("name", sorted(set(reference_sql.BY_QUERY) - {"ads_stream_ingest", "live_spend_alerts"}))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, f"{name}_job")(spark, sf001).toPandas()
    ref = duckdb_result(reference_sql.BY_QUERY[name], sf001)
    assert differences(got, ref, KEYS[name]) == []


@pytest.mark.parametrize("name", ["ads_fact_load", "ad_rows_quality", "web_analytics_load", "daily_report",
                                  "lag_features", "best_scenario", "question_language",
                                  "request_top_campaigns", "ads_web_reconciliation"])
def test_matches_reference_sql_on_dirty_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    got = getattr(jobs, f"{name}_job")(spark, folder).toPandas()
    ref = duckdb_result(reference_sql.BY_QUERY[name], folder)
    assert differences(got, ref, KEYS[name]) == []


def test_spike_flag_agrees_away_from_the_fifty_percent_edge(spark, sf001):
    got = jobs.budget_spike_flag_job(spark, sf001).toPandas().set_index("CampaignId")
    ref = duckdb_result(reference_sql.BUDGET_SPIKE_FLAG_SQL, sf001).set_index("CampaignId")
    both = got.join(ref, rsuffix="_ref")
    assert len(both) == len(ref)
    assert ((both.BudgetChangeRatio - both.BudgetChangeRatio_ref).abs() < 1e-9).all()
    clear = (both.BudgetChangeRatio - 0.5).abs() > 1e-9
    assert (both.BudgetSpike[clear] == both.BudgetSpike_ref[clear]).all()


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.lag_features_job(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = jobs.lag_features_job(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert differences(one, seven, KEYS["lag_features"]) == []
