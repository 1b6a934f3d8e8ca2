"""Budget scenario grids, the best scenario per campaign and its uplift over the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import campaign_type, ratio, scenario_factors

SCENARIO_COLUMNS = ["CampaignId", "Campaign", "CampaignType", "ScenarioFactor", "CurrentSpend",
                    "ScenarioSpend", "PredictedConversions", "PredictedRevenue", "PredictedProfit",
                    "PredictedROAS"]

RESPONSE_ELASTICITY = 0.8  # revenue and conversions grow with budget ** 0.8 in the naive grid


def campaign_daily_history(fact: DataFrame) -> DataFrame:
    """Per CampaignId: latest name (ties: smallest), its type, average daily spend/conv/revenue
    and its fact row count (``Rows``)."""
    latest_name = F.min(F.struct((-F.datediff("Date", F.lit("1970-01-01"))).alias("d"),
                                 F.col("Campaign").alias("n")))
    # Spend is a whole number of micros: summing the integers is exact and independent of
    # the summation order, so budget ratios at +10/+25/+50% are decided the same way on
    # every run and partitioning.
    exact_spend = F.sum(F.round(F.col("Spend") * 1e6).cast("long")) / 1e6
    g = fact.groupBy("CampaignId").agg(
        latest_name.alias("_ln"), F.countDistinct("Date").alias("_days"),
        exact_spend.alias("_s"), F.sum("Conversions").alias("_c"), F.sum("ConversionValue").alias("_r"),
        F.count("*").alias("Rows"))
    return g.select("CampaignId", F.col("_ln.n").alias("Campaign"),
                    campaign_type(F.col("_ln.n")).alias("CampaignType"),
                    (F.col("_s") / F.col("_days")).alias("AvgSpend"),
                    (F.col("_c") / F.col("_days")).alias("AvgConversions"),
                    (F.col("_r") / F.col("_days")).alias("AvgRevenue"), "Rows")


def naive_budget_scenarios(fact: DataFrame, elasticity: float = RESPONSE_ELASTICITY) -> DataFrame:
    """Rule-based scenario grid: average daily history scaled by factor ** elasticity."""
    return scenario_grid(campaign_daily_history(fact), elasticity)


def scenario_grid(history: DataFrame, elasticity: float = RESPONSE_ELASTICITY) -> DataFrame:
    """The naive grid from a ``campaign_daily_history`` table."""
    g = history.select("*", F.explode(scenario_factors("CampaignType")).alias("ScenarioFactor"))
    f = F.col("ScenarioFactor")
    spend = F.col("AvgSpend") * f
    live = spend > 0
    rev = F.when(live, F.col("AvgRevenue") * F.pow(f, elasticity)).otherwise(0.0)
    g = g.select("CampaignId", "Campaign", "CampaignType", "ScenarioFactor",
                 F.col("AvgSpend").alias("CurrentSpend"), spend.alias("ScenarioSpend"),
                 F.when(live, F.col("AvgConversions") * F.pow(f, elasticity)).otherwise(0.0)
                 .alias("PredictedConversions"),
                 rev.alias("PredictedRevenue"))
    live = F.col("ScenarioSpend") > 0
    return g.select(*g.columns,
                    F.when(live, F.col("PredictedRevenue") - F.col("ScenarioSpend")).otherwise(0.0)
                    .alias("PredictedProfit"),
                    F.when(live, ratio("PredictedRevenue", "ScenarioSpend")).otherwise(0.0).alias("PredictedROAS"))


def scenario_score() -> F.Column:
    return 0.45 * F.col("PredictedRevenue") + 0.35 * F.col("PredictedProfit") + 20 * F.col("PredictedROAS")


def best_scenario(scenarios: DataFrame, *keys: str) -> DataFrame:
    """Per campaign (or other ``keys``) the scenario with the highest score; ties keep the lowest factor.

    An aggregation (max of a struct led by the score) instead of a ranking window.
    """
    keys = keys or ("CampaignId",)
    scored = scenarios.withColumn("Score", scenario_score())
    others = [c for c in scored.columns if c not in (*keys, "Score", "ScenarioFactor")]
    best = F.max(F.struct("Score", (-F.col("ScenarioFactor")).alias("_nf"), "ScenarioFactor", *others))
    agg = scored.groupBy(*keys).agg(best.alias("_b"))
    cols = [c for c in scored.columns if c not in keys]
    return agg.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def baseline_uplift(best: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Gain of each best scenario over the factor-1 scenario of its own campaign, name and channel."""
    own = [c for c in ("CampaignId", "Campaign", "Channel") if c in best.columns and c in scenarios.columns]
    base = (scenarios.filter(F.bround("ScenarioFactor", 4) == 1.0)
            .groupBy(*[F.col(c).alias(f"_{c}") for c in own])
            .agg(F.min(F.struct("PredictedRevenue", "PredictedProfit", "PredictedConversions")).alias("_b"))
            .select(*[f"_{c}" for c in own], F.col("_b.PredictedRevenue").alias("BaselinePredictedRevenue"),
                    F.col("_b.PredictedProfit").alias("BaselinePredictedProfit"),
                    F.col("_b.PredictedConversions").alias("BaselinePredictedConversions")))
    same = [best[c].eqNullSafe(base[f"_{c}"]) for c in own]  # a missing channel is a value like any other
    j = best.join(base, same, "left").drop(*[f"_{c}" for c in own])
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in
         ["BaselinePredictedRevenue", "BaselinePredictedProfit", "BaselinePredictedConversions"]}
    j = j.withColumns(z)
    up = F.col("PredictedRevenue") - F.col("BaselinePredictedRevenue")
    return j.select(
        "CampaignId", "ScenarioFactor", "BaselinePredictedRevenue", "BaselinePredictedProfit",
        "BaselinePredictedConversions", up.alias("RevenueUplift"),
        (F.col("PredictedProfit") - F.col("BaselinePredictedProfit")).alias("ProfitUplift"),
        (F.col("PredictedConversions") - F.col("BaselinePredictedConversions")).alias("ConversionUplift"),
        F.when(F.col("BaselinePredictedRevenue") > 0,
               F.bround(up / F.col("BaselinePredictedRevenue") * 100, 2)).otherwise(0.0).alias("RevenueUpliftPct"))


MODEL_SCENARIO_COLUMNS = ["CampaignId", "Campaign", "Channel", "CampaignType", "ScenarioFactor", "CurrentSpend",
                          "ScenarioSpend", "ExpectedROASMultiplier", "PredictedConversions", "PredictedRevenue",
                          "PredictedProfit", "PredictedROAS"]


def scenario_feature_rows(state: DataFrame) -> DataFrame:
    """Each latest-state feature row at every budget factor of its campaign type.

    Spend and the spend-derived features (CPC, CPA, ROAS, Profit) are recomputed for
    the scenario spend; every other feature, lags included, keeps its value.
    """
    g = state.withColumn("CampaignType", campaign_type("Campaign"))
    g = g.select("*", F.explode(scenario_factors("CampaignType")).alias("ScenarioFactor"))
    g = g.withColumn("CurrentSpend", F.col("Spend")).withColumn("Spend", F.col("CurrentSpend") * F.col("ScenarioFactor"))
    return g.withColumns({
        "CPC": ratio("Spend", "Clicks"), "CPA": ratio("Spend", "Conversions"),
        "ROAS": ratio("ConversionValue", "Spend"), "Profit": F.col("ConversionValue") - F.col("Spend"),
    })


def model_budget_scenarios(feature_rows: DataFrame, conversions_model, revenue_model) -> DataFrame:
    """Score scenario feature rows with both forecasts (one batch ``transform`` per model)."""
    scored = conversions_model.transform(feature_rows).withColumnRenamed("prediction", "_pc").drop("features")
    scored = revenue_model.transform(scored).withColumnRenamed("prediction", "_pr").drop("features")
    spend = F.bround(F.col("CurrentSpend") * F.col("ScenarioFactor"), 2)
    mult = F.when(F.col("ExpectedROASMultiplier") <= 0, 1.0).otherwise(F.col("ExpectedROASMultiplier"))
    live = spend > 0
    rev = F.bround(F.greatest(F.col("_pr"), F.lit(0.0)) * mult, 2)
    out = scored.select(
        "CampaignId", "Campaign", "Channel", "CampaignType", "ScenarioFactor", "CurrentSpend",
        spend.alias("ScenarioSpend"), "ExpectedROASMultiplier",
        F.when(live, F.bround(F.greatest(F.col("_pc"), F.lit(0.0)), 4)).otherwise(0.0).alias("PredictedConversions"),
        F.when(live, rev).otherwise(0.0).alias("PredictedRevenue"))
    return out.select(*out.columns,
                      F.when(F.col("ScenarioSpend") > 0, F.bround(F.col("PredictedRevenue") - F.col("ScenarioSpend"), 2))
                      .otherwise(0.0).alias("PredictedProfit"),
                      F.when(F.col("ScenarioSpend") > 0,
                             F.bround(F.col("PredictedRevenue") / F.col("ScenarioSpend"), 4))
                      .otherwise(0.0).alias("PredictedROAS"))
