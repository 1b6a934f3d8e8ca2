"""Runnable jobs: each reads the landed tables of ``folder`` and returns its result DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame`` and processes the
whole of its input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.functions.dates import validate_date_range
from budgetlens.operators import (
    answers, anonymize, attribution, calendar, campaign_names, decisions, features, forecast, monthly, periods, planning,
    portfolio_optimum, proposals, questions, reconciliation, report_changes, reports, request_reports, restatements, scenarios, text,
)
from budgetlens.plans import export, publish
from budgetlens.plans.tables import Tables, within
from budgetlens.session import cut_lineage, new_work_dir, store_and_read
from budgetlens.sources import ads_fact as ads
from budgetlens.sources.holidays import holiday_calendar
from budgetlens.sources.releases import Releases


# --- Loading ----------------------------------------------------------------------------

def ads_fact_load_job(spark: SparkSession, folder: str, target: str | None = None,
                      periods: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Load the ad fact into ``target`` (or a new work folder) and return the stored fact.

    Rows with invalid dates are quarantined with the reason.  The fact is partitioned by Date;
    a rerun, for some ``periods`` or all days, replaces only the Dates it carries.
    """
    t = Tables(spark, folder, periods=periods)
    work = target or new_work_dir(spark, "ads-fact")
    ads.quarantine_ad_rows(t.ad_rows).write.mode("overwrite").parquet(f"{work}/quarantine")
    raw = t.ad_rows.filter(within("segment_date", periods))
    ads.store_fact(spark, ads.ads_fact_with_fetch_time(raw), f"{work}/fact")
    return ads.read_stored_fact(spark, f"{work}/fact")


def ad_rows_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ad_rows_quality(Tables(spark, folder).ad_rows)


def web_analytics_load_job(spark: SparkSession, folder: str, target: str | None = None,
                           periods: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Daily web-analytics totals, written partitioned by Date as the ad fact is; returns the stored rows."""
    t = Tables(spark, folder, periods=periods)
    return store_and_read(t.web, f"{target or new_work_dir(spark, 'web-analytics')}/daily", ["Date"])


def holiday_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return holiday_calendar(Tables(spark, folder).raw("holidays"))


def adgroup_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.adgroup_split(Tables(spark, folder).ad_rows)


def campaign_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_types(Tables(spark, folder).ad_rows)


# --- Features ---------------------------------------------------------------------------

def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return calendar.calendar_features(t.fact, t.holiday_dim)


def kpi_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.kpi_features(Tables(spark, folder).fact).select(
        "Date", "CampaignId", "AdGroupId", "CTR", "CPC", "ConvRate", "CPA", "ROAS", "Profit")


def lag_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.lag_features(Tables(spark, folder).fact)


def training_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    return features.training_targets(Tables(spark, folder).fact)


def latest_campaign_state_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder).keep_fact()  # rows and the sizes of campaigns both come from it
    state = features.latest_campaign_state(features.training_rows(t.fact))
    return state.select("CampaignId", "Campaign", "Channel", "Date", "AdGroupId")


def daily_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder).keep_fact()  # rows and the sizes of campaigns both come from it
    return features.daily_features(t.fact, t.holiday_dim)


# --- Reports ----------------------------------------------------------------------------

def category_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.category_summary(t.fact, t.holiday_dim)


def product_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_summary(Tables(spark, folder).fact)


def holiday_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.holiday_impact(t.fact, t.holiday_dim)


def daily_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report, written partitioned by its analysis period; returns the stored rows."""
    t = Tables(spark, folder)
    return store_and_read(reports.daily_report(t.fact, t.holiday_dim), f"{new_work_dir(spark, 'daily-report')}/daily",
                          ["AnalysisStartDate", "AnalysisEndDate"])


def weekly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.weekly_report(t.fact, t.holiday_dim)


def monthly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_report(t.fact, t.holiday_dim)


def zero_activity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zero_activity_report(Tables(spark, folder).fact)


def rule_based_fallback_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_based_fallback(Tables(spark, folder).fact)


def reference_benchmarks_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reference_benchmarks(Tables(spark, folder).fact)


def campaign_name_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_name_conflicts(Tables(spark, folder).fact)


def channel_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_labels(Tables(spark, folder).fact)


def filter_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_options(Tables(spark, folder).fact)


# --- Period analytics -------------------------------------------------------------------

# Fixed analysis windows of the dashboard jobs.
ANALYSIS_MONTH = ("2026-03-01", "2026-03-31")
PREVIOUS_MONTH = ("2026-02-01", "2026-02-28")
CURRENT_QUARTER = ("2026-04-01", "2026-06-30")
PREVIOUS_QUARTER = ("2026-01-01", "2026-03-31")
SELECTED_HALF_YEAR = ("2026-01-01", "2026-06-30")
REPORT_TODAY = "2026-07-15"


def date_presets_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.date_presets(Tables(spark, folder).requests)


def comparison_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.comparison_ranges(Tables(spark, folder).requests)


def request_period_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return periods.request_period_kpis(t.fact, t.requests)


def kpi_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.kpi_totals(Tables(spark, folder).fact)


def daily_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.daily_trend(Tables(spark, folder).fact)


def campaign_aggregate_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.campaign_aggregate(Tables(spark, folder).fact)


def campaign_comparison_job(spark: SparkSession, folder: str, **filters: list[str]) -> DataFrame:
    """The month's campaigns next to the month before; ``filters`` are those of ``apply_dimension_filters``."""
    t = Tables(spark, folder, periods=(ANALYSIS_MONTH, PREVIOUS_MONTH))
    return periods.campaign_comparison(periods.apply_dimension_filters(t.fact, **filters), ANALYSIS_MONTH, PREVIOUS_MONTH)


def data_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.data_coverage(Tables(spark, folder).fact, *SELECTED_HALF_YEAR, REPORT_TODAY)


def campaign_period_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder, periods=(CURRENT_QUARTER, PREVIOUS_QUARTER))
    return periods.campaign_period_comparison(t.fact, CURRENT_QUARTER, PREVIOUS_QUARTER)


def campaign_top_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    return periods.campaign_top_lists(periods.campaign_aggregate(Tables(spark, folder).fact))


def roas_target_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.roas_target_gap(Tables(spark, folder).fact)


# --- Scenarios and decisions ------------------------------------------------------------

# Model fit assumed by the rule-based decision jobs (the grid has no learned model).
RULE_R2_CONVERSIONS = 0.70
RULE_R2_REVENUE = 0.80


class Decisions:
    """The decision chain over the naive scenario grid, built once per job.

    The per-campaign tables are small (one row per campaign, or per campaign and
    budget factor) and feed many branches, so they are written once to the shared
    checkpoint folder: later stages read them instead of re-deriving them from the
    fact, and a lost executor does not force the chain to be recomputed.
    """

    def __init__(self, t: Tables):
        # One pass over the fact: per-campaign history feeds the grid and the confidence.
        history = cut_lineage(scenarios.campaign_daily_history(t.fact))
        self.scenarios = scenarios.scenario_grid(history)
        self.best = cut_lineage(scenarios.best_scenario(self.scenarios))
        self.uplift = scenarios.baseline_uplift(self.best, self.scenarios)
        self.actions = decisions.budget_actions(self.best)
        training = history.select("CampaignId", (F.col("Rows") - 1).alias("HistoryRows"))
        self.confidence = decisions.model_confidence(history, training, RULE_R2_CONVERSIONS, RULE_R2_REVENUE)
        self.guardrail = decisions.confidence_guardrail(self.actions, self.confidence)
        self.spikes = decisions.budget_spike_flag(self.actions)
        self.rows = cut_lineage(decisions.decision_rows(self.guardrail, self.actions, self.uplift, self.spikes,
                                                        self.confidence))

    @property
    def allocation(self) -> DataFrame:
        recs = self.guardrail.select("CampaignId", "RecommendedBudget").join(
            self.actions.select("CampaignId", "CurrentSpend"), "CampaignId")
        return decisions.portfolio_allocation(recs)

    @property
    def risk(self) -> DataFrame:
        return decisions.recommendation_risk(self.guardrail, self.actions, self.spikes, self.confidence)

    @property
    def classes(self) -> DataFrame:
        return decisions.recommendation_classes(self.rows)

    @property
    def risk_points(self) -> DataFrame:
        return decisions.recommendation_risk_points(self.rows)


def naive_budget_scenarios_job(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.naive_budget_scenarios(Tables(spark, folder).fact)


def best_scenario_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).best


def baseline_uplift_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).uplift


def budget_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).actions


def model_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).confidence


def confidence_guardrail_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).guardrail


def budget_spike_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).spikes


def budget_clamp_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.budget_clamp(Decisions(Tables(spark, folder)).actions)


def portfolio_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).allocation


def recommendation_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).risk.drop("PredictedROAS")


def action_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.action_summary(Decisions(Tables(spark, folder)).risk)


def top_risks_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.top_risks(Decisions(Tables(spark, folder)).risk)


def recommendation_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).classes.select("CampaignId", "Class", "PriorityPoints", "Priority")


def recommendation_risk_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return Decisions(Tables(spark, folder)).risk_points.select("CampaignId", "RiskScore100", "Reasons")


def risk_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    d = Decisions(Tables(spark, folder))
    pts = decisions.recommendation_risk_points(d.classes)
    return decisions.risk_ranking(pts)


def metric_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.metric_ranking(Decisions(Tables(spark, folder)).rows)


def class_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.class_totals(Decisions(Tables(spark, folder)).classes)


def class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.class_report(Decisions(Tables(spark, folder)).classes)


def portfolio_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    d = Decisions(t)
    return decisions.portfolio_totals(d.allocation, d.actions, d.guardrail, d.spikes, d.best,
                                      reports.category_summary(t.fact, t.holiday_dim))


# --- Planning and proposals -------------------------------------------------------------

def _plan(t: Tables):
    d = Decisions(t)
    alloc = d.allocation.join(d.best.select("CampaignId", "Campaign"), "CampaignId")
    plan = planning.budget_plan(t.requests, alloc)
    return d, plan


def budget_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(Tables(spark, folder))[1]


def plan_interpolation_job(spark: SparkSession, folder: str) -> DataFrame:
    d, plan = _plan(Tables(spark, folder))
    return planning.plan_interpolation(plan, planning.scenario_curves(d.scenarios))


def plan_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    d, plan = _plan(Tables(spark, folder))
    interp = planning.plan_interpolation(plan, planning.scenario_curves(d.scenarios))
    return planning.plan_totals(interp, plan)


def new_campaign_proposals_job(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.new_campaign_proposals(Tables(spark, folder).fact)


# --- Forecasts --------------------------------------------------------------------------

_FORECAST_RUNS: dict = {}


def forecast_training_rows(t: Tables) -> DataFrame:
    """Model feature rows with next-row targets (each campaign's last row has none)."""
    return features.daily_features(t.fact, t.holiday_dim).filter(
        F.col("Target_Conversions_Next").isNotNull())


def input_files(df: DataFrame) -> tuple:
    """Names, sizes and change times of the files behind ``df``; no row is read."""
    spark = df.sparkSession
    paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name)) for name in df.inputFiles()]
    found = [path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path) for path in paths]
    return tuple(sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in found))


def forecast_run(spark: SparkSession, folder: str, split: str = "hash",
                 params: forecast.ForecastParams = forecast.ForecastParams(),
                 periods: tuple[tuple[str, str], ...] = ()) -> forecast.ForecastRun:
    """Train and select once per input files, periods, split and params in this process; later jobs reuse it."""
    t = Tables(spark, folder, periods=periods)
    key = (input_files(t.ad_rows), input_files(t.raw("holidays")), periods, split, params)
    if key not in _FORECAST_RUNS:
        run = forecast.train_and_select(spark, forecast_training_rows(t), params, split)
        store = new_work_dir(spark, "forecast-models")
        forecast.save_selected(run, store)
        # Metrics with training seconds per candidate, beside the saved models.
        forecast.metrics_frame(spark, run).coalesce(1).write.mode("overwrite").parquet(f"{store}/metrics")
        _FORECAST_RUNS[key] = run
    return _FORECAST_RUNS[key]


def forecast_model_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.metrics_frame(spark, forecast_run(spark, folder)).drop("TrainingSeconds")


def forecast_time_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.metrics_frame(spark, forecast_run(spark, folder, "time")).drop(
        "TrainingSeconds", "SelectionMetric")


def feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.feature_importance(spark, forecast_run(spark, folder))


def model_r2_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.model_r2_summary(forecast.metrics_frame(spark, forecast_run(spark, folder)))


def _scenario_features(t: Tables) -> DataFrame:
    rows = forecast_training_rows(t)
    state = features.latest_campaign_state(rows)
    return scenarios.scenario_feature_rows(state)


def budget_scenarios_job(spark: SparkSession, folder: str) -> DataFrame:
    run = forecast_run(spark, folder)
    t = Tables(spark, folder)
    return scenarios.model_budget_scenarios(_scenario_features(t), run.selected_model("Conversions"),
                                            run.selected_model("Revenue"))


def scenario_attributions_job(spark: SparkSession, folder: str) -> DataFrame:
    return attributions(spark, forecast_run(spark, folder), _scenario_features(Tables(spark, folder)))


def attributions(spark: SparkSession, run: forecast.ForecastRun, rows: DataFrame) -> DataFrame:
    """The features that moved the forecasts of scenario feature ``rows`` most."""
    work = new_work_dir(spark, "attribution-trees")
    models = {target: attribution.load_trees(spark, run.selected_model(target).stages[-1], f"{work}/{target}")
              for target in forecast.TARGETS}
    return attribution.top_attributions(rows, features.FEATURE_COLUMNS, models)


# --- Anonymisation and questions ----------------------------------------------------------

def anonymize_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shared pseudonym map and write anonymised copies of the published tables
    (the originals are never touched); returns the map."""
    t = Tables(spark, folder).keep_fact()
    t.web = cut_lineage(t.web, "web")
    mapping = cut_lineage(anonymize.pseudonym_map(t.fact, t.web))
    work = new_work_dir(spark, "anonymised")
    d = Decisions(t)
    named = {"Campaign": "Campaign", "Category": "Category", "Channel": "Channel", "ProductGroup": "Product"}
    tables = report_outputs(t) | {
        "web_analytics_load": t.web, "budget_scenarios": d.scenarios,
        "recommendation_summary": text.recommendation_summary(d.best, d.rows, d.allocation),
        "new_campaign_proposals": proposals.new_campaign_proposals(t.fact),
    }
    for name, df in tables.items():
        cols = {c: k for c, k in named.items() if c in df.columns}
        anonymize.anonymize_table(df, mapping, cols).write.mode("overwrite").parquet(f"{work}/{name}")
    return mapping


def question_scrub_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    # The map (one row per distinct name) is read twice: written once to the shared folder.
    return anonymize.question_scrub(t.questions, cut_lineage(anonymize.pseudonym_map(t.fact, t.web)))


def leak_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymise daily_report, web analytics and question texts, then count leaking rows."""
    t = Tables(spark, folder).keep_fact()  # the map and the daily report both come from it
    t.web = cut_lineage(t.web, "web")
    mapping = cut_lineage(anonymize.pseudonym_map(t.fact, t.web))
    names = mapping.filter(F.col("Kind") == "Campaign").select("Value")
    daily = anonymize.anonymize_table(reports.daily_report(t.fact, t.holiday_dim), mapping,
                                      {"Campaign": "Campaign", "Category": "Category", "Channel": "Channel"})
    web = anonymize.anonymize_table(t.web, mapping, {"Campaign": "Campaign"})
    questions = anonymize.question_scrub(t.questions, mapping).select("ScrubbedText")
    out = None
    for name, df in [("daily_report", daily), ("web_analytics_load", web), ("analyst_questions", questions)]:
        part = anonymize.leaking_rows(df, names).select(F.lit(name).alias("TableName"), "LeakingRows")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("Passed", F.col("LeakingRows") == 0)


def question_language_job(spark: SparkSession, folder: str) -> DataFrame:
    return questions.question_language(Tables(spark, folder).questions)


def question_intent_job(spark: SparkSession, folder: str) -> DataFrame:
    return questions.question_intent(Tables(spark, folder).questions)


# --- Texts and the summary table ----------------------------------------------------------

def _rows_with_risk(d: Decisions) -> DataFrame:
    pts = decisions.recommendation_risk_points(d.classes)
    return pts


def recommendation_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    return text.recommendation_reason(Decisions(Tables(spark, folder)).rows)


def decision_explanation_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return text.decision_explanation_text(_rows_with_risk(Decisions(Tables(spark, folder))))


def campaign_prompt_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return text.campaign_prompt_text(Decisions(Tables(spark, folder)).rows)


def _portfolio_totals(t: Tables, d: Decisions) -> DataFrame:
    return decisions.portfolio_totals(d.allocation, d.actions, d.guardrail, d.spikes, d.best,
                                      reports.category_summary(t.fact, t.holiday_dim))


def portfolio_commentary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return text.portfolio_commentary(_portfolio_totals(t, Decisions(t)))


def executive_status_sentence_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    d = Decisions(t)
    cov = periods.data_coverage(t.fact, *SELECTED_HALF_YEAR, REPORT_TODAY).select("Coverage", "Sufficient")
    return text.executive_status_sentence(_portfolio_totals(t, d), decisions.action_summary(d.risk), cov)


def recommendation_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    d = Decisions(Tables(spark, folder))
    return text.recommendation_summary(d.best, d.rows, d.allocation)


# --- Loading with upserts -----------------------------------------------------------------

UPSERT_CUTOFF = "2026-01-01 00:00:00"


def ads_fact_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact of rows fetched before the cutoff, then merge the later rows into it."""
    raw = Tables(spark, folder).ad_rows
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp_ntz")
    work = new_work_dir(spark, "ads-fact-upsert")
    ads.store_fact(spark, ads.ads_fact_with_fetch_time(raw.filter(F.col("fetched_at") < cutoff)), f"{work}/fact")
    ads.upsert_into_stored_fact(spark, f"{work}/fact", raw.filter(F.col("fetched_at") >= cutoff),
                                f"{work}/quarantine")
    return ads.read_stored_fact(spark, f"{work}/fact")


# --- Exports, publication and the full run ------------------------------------------------

def report_outputs(t: Tables) -> dict[str, DataFrame]:
    return {
        "category_summary": reports.category_summary(t.fact, t.holiday_dim),
        "product_summary": reports.product_summary(t.fact),
        "holiday_impact": reports.holiday_impact(t.fact, t.holiday_dim),
        "daily_report": reports.daily_report(t.fact, t.holiday_dim),
        "weekly_report": reports.weekly_report(t.fact, t.holiday_dim),
        "monthly_report": reports.monthly_report(t.fact, t.holiday_dim),
        "zero_activity_report": reports.zero_activity_report(t.fact),
    }


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder).keep_fact()
    return export.export_csv(spark, report_outputs(t), new_work_dir(spark, "csv-export"))


# An embedded in-memory Derby database lives inside this JVM only.
LOCAL_JDBC_URL = "jdbc:derby:memory:budgetlens;create=true"


def jdbc_export_job(spark: SparkSession, folder: str, url: str = LOCAL_JDBC_URL, mode: str = "replace") -> DataFrame:
    t = Tables(spark, folder).keep_fact()
    return export.export_jdbc(spark, report_outputs(t), url, mode,
                              {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if "derby" in url else None)


PUBLISH_PERIOD = ("2025-01-01", "2025-03-31")


def period_analysis_publish_job(spark: SparkSession, folder: str, target: str | None = None,
                                period: tuple[str, str] = PUBLISH_PERIOD) -> DataFrame:
    """Publish a period's analysis in ``target`` (or a new work folder), beside the periods already there."""
    validate_date_range(*period)
    t = Tables(spark, folder, periods=(period,)).keep_fact()
    start, end = period
    outputs = {
        "daily": reports.daily_report(t.fact, t.holiday_dim, start, end),
        "fallback": reports.stamp_period(reports.rule_based_fallback(t.fact), start, end),
    }
    return publish.publish_period(spark, outputs, start, end, target or new_work_dir(spark, "published"), folder,
                                  dated={"daily"})


MIN_MODEL_ROWS = 20


def full_budget_run_job(spark: SparkSession, folder: str, period: tuple[str, str] | None = None,
                        target: str | None = None,
                        params: forecast.ForecastParams = forecast.ForecastParams()) -> DataFrame:
    """Whole batch run over ``period`` (or all days): reports, web totals, forecasts (or the
    rule-based fallback), decisions, allocation and summary; returns the final summary.

    Every output is exported to ``target`` (or a new work folder), stamped with the period.
    """
    chosen = (validate_date_range(*period) and period,) if period else ()
    t = Tables(spark, folder, periods=chosen).keep_fact()
    start, end = period or reports.analysis_period(t.fact).first()
    out_dir = target or new_work_dir(spark, "full-run")
    outputs = report_outputs(t) | {"web_analytics": t.web}

    def export_outputs() -> None:
        export.export_csv(spark, {name: reports.stamp_period(df.drop(*publish.PERIOD_COLS), start, end)
                                  for name, df in outputs.items()}, out_dir)

    n_train = decisions.training_history(t.fact).agg(F.sum("HistoryRows")).first()[0] or 0
    if n_train < MIN_MODEL_ROWS:
        summary = reports.rule_based_fallback(t.fact)
        outputs["recommendation_summary"] = summary
        export_outputs()
        return summary
    run = forecast_run(spark, folder, params=params, periods=chosen)
    conv, rev = run.selected_model("Conversions"), run.selected_model("Revenue")
    rows = cut_lineage(_scenario_features(t), "scenario-features")
    scen = cut_lineage(scenarios.model_budget_scenarios(rows, conv, rev))
    best = cut_lineage(scenarios.best_scenario(scen.drop("ExpectedROASMultiplier")))
    chosen_rows = rows.join(best, ["CampaignId", "Campaign", "Channel", "ScenarioFactor"], "left_semi")
    drivers = cut_lineage(attributions(spark, run, chosen_rows), "drivers")
    uplift = scenarios.baseline_uplift(best, scen)
    actions = decisions.budget_actions(best)
    r2 = {r["Model"]: r["R2"] for r in run.metrics if r["Selected"]}
    confidence = decisions.model_confidence(t.fact, decisions.training_history(t.fact), r2["Conversions"],
                                            r2["Revenue"])
    guardrail = decisions.confidence_guardrail(actions, confidence)
    spikes = decisions.budget_spike_flag(actions)
    rows = decisions.decision_rows(guardrail, actions, uplift, spikes, confidence)
    recs = guardrail.select("CampaignId", "RecommendedBudget").join(actions.select("CampaignId", "CurrentSpend"),
                                                                    "CampaignId")
    allocation = decisions.portfolio_allocation(recs)
    summary = cut_lineage(text.recommendation_summary(best, rows, allocation, drivers=drivers), "summary")
    totals = decisions.portfolio_totals(allocation, actions, guardrail, spikes, best,
                                              reports.category_summary(t.fact, t.holiday_dim))
    export.write_text(text.portfolio_commentary(totals), f"{out_dir}/portfolio_commentary", "Commentary")
    outputs.update({
        "portfolio_totals": totals, "budget_scenarios": scen, "model_metrics": forecast.metrics_frame(spark, run),
        "feature_importance": forecast.feature_importance(spark, run), "recommendation_summary": summary,
        "new_campaign_proposals": proposals.new_campaign_proposals(t.fact), "portfolio_allocation": allocation,
        "scenario_attributions": drivers,
    })
    export_outputs()
    return summary


# --- Added jobs ---------------------------------------------------------------------------

def top_opportunities_job(spark: SparkSession, folder: str) -> DataFrame:
    d = Decisions(Tables(spark, folder))
    return decisions.top_opportunities(d.risk, d.rows, d.best)


def campaign_proposal_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Name, risk, dates and holiday strategy of the test that each proposal asks for."""
    t = Tables(spark, folder).keep_fact()
    return proposals.proposal_tests(proposals.new_campaign_proposals(t.fact), t.fact, t.holiday_dim)


def campaign_test_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The test plan of the new campaign proposals."""
    t = Tables(spark, folder).keep_fact()
    return proposals.campaign_test_plan(proposals.new_campaign_proposals(t.fact), t.fact, t.holiday_dim)


def metric_ranking_by_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return decisions.metric_ranking_by_class(Decisions(Tables(spark, folder)).classes)


def budget_request_plan_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every planned budget next to the points of its campaign's scenario curve."""
    d, plan = _plan(Tables(spark, folder))
    planned = planning.plan_interpolation(plan, planning.scenario_curves(d.scenarios), ("request_id", "CurrentSpend"))
    return planning.plan_curve(planned, d.scenarios)


def recommendation_history_job(spark: SparkSession, folder: str, target: str | None = None,
                               periods: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Recommendations of every calendar month, stored in ``target`` (or a new work folder).

    They are partitioned by analysis period: a rerun with ``periods`` of whole months replaces
    only those months.  Returns all stored rows.
    """
    t = Tables(spark, folder, periods=periods)
    t.fact = monthly.by_month(t.fact)
    history = monthly.recommendation_history(Decisions(t).rows)
    return store_and_read(history, f"{target or new_work_dir(spark, 'monthly')}/recommendations",
                          ["AnalysisStartDate", "AnalysisEndDate"])


def recommendation_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.recommendation_backtest(Tables(spark, folder).fact)


def request_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_reports.request_recommendations(Tables(spark, folder).requests, recommendation_history_job(spark, folder))


def request_top_campaigns_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return request_reports.request_top_campaigns(t.fact, t.requests)


def ads_web_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconciliation.ads_web_reconciliation(t.fact, t.web)


def assistant_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    d = Decisions(t)
    rows = decisions.recommendation_risk_points(d.classes).join(d.best.select("CampaignId", "Campaign"), "CampaignId")
    return answers.assistant_answers(t.questions, cut_lineage(rows, "answers"))


def explained_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The selected forecasts' recommendation per campaign, with what moved each forecast most."""
    t = Tables(spark, folder)
    run = forecast_run(spark, folder)
    rows = cut_lineage(_scenario_features(t), "scenario-features")
    scored = cut_lineage(scenarios.model_budget_scenarios(rows, run.selected_model("Conversions"), run.selected_model("Revenue")))
    best = cut_lineage(scenarios.best_scenario(scored, "CampaignId", "Campaign", "Channel"))
    chosen = rows.join(best, attribution.SCENARIO_KEY, "left_semi")
    models = {m["Model"]: (m["Algorithm"], m["R2"]) for m in run.metrics if m["Selected"]}
    return text.explained_recommendations(best, scored, chosen, attributions(spark, run, chosen), models)


def request_top_budgets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten campaigns that get most in every request's budget plan."""
    t = Tables(spark, folder)
    d = Decisions(t)
    return planning.request_top_budgets(t.requests, cut_lineage(d.allocation.join(d.best.select("CampaignId", "Campaign"), "CampaignId")))


def assistant_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the assistant's commentary service is told: the latest days, recommendations, budgets and model figures."""
    t = Tables(spark, folder).keep_fact()
    d = Decisions(t)
    run = forecast_run(spark, folder)
    by_campaign = {"order": ["CampaignId"], "subject": "CampaignId"}
    commentary = text.portfolio_commentary(_portfolio_totals(t, d))
    parts = [
        answers.extract(reports.daily_report(t.fact, t.holiday_dim), "daily_performance",
                        ["Date", "Campaign", "Channel", "Category"], 30, "Campaign", "Date", last=True),
        answers.extract(d.guardrail, "recommendations", n=100, **by_campaign),
        answers.extract(d.allocation, "portfolio_allocation", n=50, **by_campaign),
        answers.extract(text.recommendation_summary(d.best, d.rows, d.allocation), "recommendation_summary", n=30, **by_campaign),
        answers.extract(forecast.metrics_frame(spark, run).drop("TrainingSeconds"), "model_validation", ["Model", "RMSE", "MAE"], 30),
        answers.extract(forecast.feature_importance(spark, run), "feature_importance", ["-Importance", "Model", "Feature"], 20),
        answers.extract(commentary, "executive_commentary", ["Commentary"], 1),
    ]
    return reduce(DataFrame.unionByName, parts)


def campaign_name_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign's names with the days they were valid, so that reports can follow it through renames."""
    return campaign_names.campaign_name_history(Tables(spark, folder).fact)


def daily_report_changes_job(spark: SparkSession, folder: str, target: str | None = None, since: str = UPSERT_CUTOFF) -> DataFrame:
    """Bring the daily report stored in ``target`` (or a new work folder) up to date; returns the rows that changed.

    A folder without a report first gets the one of all fetches before ``since``.  Running the
    job again leaves the report as it is.
    """
    t = Tables(spark, folder)
    path = target or new_work_dir(spark, "daily-report")
    changes = cut_lineage(report_changes.daily_report_changes(t.ad_rows, since), "report-changes")
    report = reports.daily_rows(ads.ads_fact_load(t.ad_rows.filter(F.col("fetched_at") < F.lit(since).cast("timestamp_ntz"))), t.holiday_dim)
    store = Releases(spark, path)
    if store.read("daily", report.schema).isEmpty():
        store.release(store.stage({"daily": report}, ["Date"]), ["daily"])
    report_changes.update_stored_report(spark, path, changes, t.holiday_dim)
    return changes


def portfolio_optimum_job(spark: SparkSession, folder: str) -> DataFrame:
    """The budgets that make the most of today's total spend."""
    return portfolio_optimum.portfolio_optimum(cut_lineage(scenarios.naive_budget_scenarios(Tables(spark, folder).fact), "scenarios"))


def request_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's figures as the data stood when it was made, next to today's."""
    t = Tables(spark, folder)
    return restatements.request_restatements(t.ad_rows, t.requests)
