"""Compare a Spark result with a DuckDB reference result over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ad_rows", "web_rows", "holidays", "budget_requests", "analyst_questions"]

# Grain of each query's result: rows are matched on these columns.
KEYS = {
    "ads_fact_load": ["Date", "CampaignId", "AdGroupId"], "adgroup_split": ["AdGroup"],
    "campaign_type": ["Campaign"], "holiday_calendar": ["HolidayDate"],
    "web_analytics_load": ["Date", "Campaign", "SourceMedium"], "ad_rows_quality": ["Problem"],
    "calendar_features": ["Date"], "kpi_features": ["Date", "CampaignId", "AdGroupId"],
    "category_summary": ["Category", "Season"], "product_summary": ["Category", "ProductGroup", "Campaign"],
    "holiday_impact": ["IsHoliday", "IsPreHoliday"],
    "daily_report": ["Date", "Campaign", "Channel", "Category", "IsHoliday", "HolidayName", "Season"],
    "weekly_report": ["Week", "Campaign", "Channel", "Category", "Season"],
    "monthly_report": ["Month", "Campaign", "Channel", "Category", "Season"],
    "zero_activity_report": ["CampaignId", "Campaign", "Channel"],
    "rule_based_fallback": ["CampaignId", "Campaign", "Channel", "Category", "ProductGroup"],
    "reference_benchmarks": ["CampaignType", "Channel", "Category", "ProductGroup"],
    "campaign_name_conflicts": ["Campaign"], "channel_labels": ["Channel"],
    "filter_options": ["Dimension", "Value"], "kpi_totals": [], "daily_trend": ["Date"],
    "campaign_aggregate": ["Campaign"], "roas_target_gap": ["CampaignId"], "data_coverage": [],
    "campaign_period_comparison": ["CampaignId", "Campaign"], "lag_features": ["Date", "CampaignId", "AdGroupId"],
    "training_targets": ["Date", "CampaignId", "AdGroupId"],
    "latest_campaign_state": ["CampaignId", "Campaign", "Channel"],
    "naive_budget_scenarios": ["CampaignId", "ScenarioFactor"], "best_scenario": ["CampaignId"],
    "budget_actions": ["CampaignId"], "budget_spike_flag": ["CampaignId"], "budget_clamp": ["CampaignId"],
    "model_confidence": ["CampaignId"], "question_language": ["question_id"],
    "baseline_uplift": ["CampaignId"], "confidence_guardrail": ["CampaignId"], "portfolio_allocation": ["CampaignId"],
    "recommendation_classes": ["CampaignId"], "class_totals": ["Class"], "metric_ranking": ["Metric", "Rank"],
    "budget_plan": ["request_id", "CampaignId"], "plan_interpolation": ["request_id", "CampaignId"],
    "plan_totals": ["request_id"], "new_campaign_proposals": ["ProposalId"], "campaign_top_lists": ["List", "Rank"],
    "campaign_comparison": ["Campaign"], "anonymize_outputs": ["Kind", "Value"],
    "recommendation_risk": ["CampaignId"], "action_summary": [], "top_risks": ["Rank"],
    "recommendation_risk_points": ["CampaignId"], "risk_ranking": ["Rank"], "portfolio_totals": [],
    "ads_fact_upsert": ["Date", "CampaignId", "AdGroupId"], "ads_stream_ingest": ["Date", "CampaignId", "AdGroupId"],
    "csv_export": ["TableName"], "jdbc_export": ["TableName"],
    "request_top_campaigns": ["request_id", "Metric", "Rank"], "ads_web_reconciliation": ["Date", "CampaignKey"],
    "metric_ranking_by_class": ["Class", "Metric", "Rank"], "live_spend_alerts": ["CampaignId", "Date"],
    "budget_request_plan_curve": ["request_id", "CampaignId", "ScenarioFactor"],
    "campaign_name_history": ["CampaignId", "Version"], "request_restatements": ["request_id"],
    "daily_report_changes": ["Date", "Campaign", "Channel", "Category"],
    "date_presets": ["request_id"], "comparison_ranges": ["request_id"], "request_period_kpis": ["request_id"],
}


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return str([_norm(x) for x in list(v)])
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" else str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def differences(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-6,
                limit: int = 5) -> list[str]:
    """Human-readable differences between two results (empty when they agree)."""
    out = []
    if set(spark_pdf.columns) != set(ref_pdf.columns):
        return [f"columns differ: spark {sorted(spark_pdf.columns)} vs reference {sorted(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        out.append(f"row counts differ: spark {len(spark_pdf)} vs reference {len(ref_pdf)}")
    cols = list(spark_pdf.columns)
    a = [[_norm(v) for v in row] for row in spark_pdf[cols].itertuples(index=False)]
    b = [[_norm(v) for v in row] for row in ref_pdf[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in keys]

    def key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        out.append(f"{c}: {x!r} vs {y!r} at {key(ra)}")
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    out.append(f"{c}: {x!r} vs {y!r} at {key(ra)}")
            elif x != y and not (isinstance(x, bool) or isinstance(y, bool)) or (
                    (isinstance(x, bool) or isinstance(y, bool)) and bool(x) != bool(y)):
                out.append(f"{c}: {x!r} vs {y!r} at {key(ra)}")
            if len(out) >= limit:
                return out
    return out
