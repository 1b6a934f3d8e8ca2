"""What-if budget plans per dashboard request and their predicted outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clipped(column: str) -> F.Column:
    return F.greatest(F.coalesce(F.col(column), F.lit(0.0)), F.lit(0.0))


def plan_sums() -> dict[str, F.Column]:
    """What ``planned`` needs to know of all campaigns that a plan covers."""
    return {"_budgets": F.sum(clipped("OptimizedPortfolioBudget")), "_spend": F.sum(clipped("CurrentSpend")), "_n": F.count("*")}


def planned(rows: DataFrame) -> DataFrame:
    """Add ``PlannedBudget`` and ``Weight``, which the plan mode goes by, to campaigns of a request.

    Mode ``model`` plans the recommended budget and ``portfolio`` the allocated one.  Any other
    shares ``total_budget`` by allocated budgets, or by current spend, or else evenly.
    """
    by_budget, by_spend = F.col("_budgets") > 0, F.col("_spend") > 0
    weight = (F.when(by_budget, clipped("OptimizedPortfolioBudget")).when(by_spend, clipped("CurrentSpend")).otherwise(F.lit(1.0)))
    whole = F.when(by_budget, F.col("_budgets")).when(by_spend, F.col("_spend")).otherwise(F.col("_n").cast("double"))
    of_mode = lambda other: (F.when(F.col("plan_mode") == "model", clipped("RecommendedBudget"))
                             .when(F.col("plan_mode") == "portfolio", clipped("OptimizedPortfolioBudget")).otherwise(other))
    return rows.withColumns({"Weight": of_mode(weight), "PlannedBudget": of_mode(weight / whole * clipped("total_budget"))})


def request_top_budgets(requests: DataFrame, allocation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest planned budgets of every request; a request without a filter plans all campaigns.

    ``allocation`` is that of ``budget_plan``.  All requests without a filter rank the campaigns
    alike within a plan mode, so those leaders are found once and never joined to other campaigns.
    Weights equal to six decimals tie by CampaignId.
    """
    asked = requests.select("request_id", "plan_mode", "total_budget", F.coalesce("campaign_filter", F.array()).alias("_names"))
    order = [F.round("Weight", 6).desc(), F.col("CampaignId")]
    columns = ["request_id", "Rank", "CampaignId", "Campaign", "CurrentSpend", "PlannedBudget"]

    per_request = Window.partitionBy("request_id")
    named = asked.where(F.size("_names") > 0).withColumn("Campaign", F.explode(F.array_distinct("_names"))).join(allocation, "Campaign")
    named = planned(named.withColumns({name: total.over(per_request) for name, total in plan_sums().items()}))
    named = named.withColumn("Rank", F.row_number().over(per_request.orderBy(*order))).where(F.col("Rank") <= n)

    every = allocation.crossJoin(F.broadcast(allocation.agg(*[total.alias(name) for name, total in plan_sums().items()])))  # one row
    mode = lambda column: F.when(F.col(column).isin("model", "portfolio"), F.col(column)).otherwise("custom").alias("_mode")
    leaders = None
    for name in ("model", "portfolio", "custom"):
        best = planned(every.withColumns({"plan_mode": F.lit(name), "total_budget": F.lit(0.0)})).orderBy(*order).limit(n)
        best = best.withColumn("Rank", F.row_number().over(Window.orderBy(*order)))  # over at most n rows
        leaders = best if leaders is None else leaders.unionByName(best)
    leaders = leaders.select(mode("plan_mode"), "Rank", *allocation.columns, *plan_sums())
    open_ = planned(asked.where(F.size("_names") == 0).withColumn("_mode", mode("plan_mode")).join(F.broadcast(leaders), "_mode"))
    return named.select(*columns).unionByName(open_.select(*columns))


def budget_plan(requests: DataFrame, allocation: DataFrame) -> DataFrame:
    """Per (request, campaign in its filter): the planned budget of its mode.

    ``allocation`` has CampaignId, Campaign, CurrentSpend, RecommendedBudget,
    OptimizedPortfolioBudget.  Requests are exploded into their distinct filter names
    and equi-joined by name; the per-request weight sums are a window partitioned by
    request, whose size is bounded by the request's filter list.
    """
    reqs = (requests.filter(F.size(F.coalesce("campaign_filter", F.array())) > 0)
            .select("request_id", "plan_mode", "total_budget",
                    F.explode(F.array_distinct("campaign_filter")).alias("Campaign")))
    chosen = reqs.join(allocation, "Campaign")
    per_request = Window.partitionBy("request_id")
    j = planned(chosen.withColumns({name: total.over(per_request) for name, total in plan_sums().items()}))
    change = F.col("PlannedBudget") - F.col("CurrentSpend")
    return j.select("request_id", "CampaignId", "CurrentSpend", "PlannedBudget",
                    change.alias("PlannedBudgetChange"),
                    F.when(F.col("CurrentSpend") > 0, change / F.col("CurrentSpend") * 100).otherwise(0.0)
                    .alias("PlannedBudgetChangePct"))


def scenario_curves(scenarios: DataFrame) -> DataFrame:
    """Per CampaignId the sorted curve points (spend, revenue, conversions).

    Predictions are 0 where spend <= 0; of points with equal spend the one with the
    larger factor is kept.  A curve has one point per budget factor (five), so the
    collected array is bounded.
    """
    live = F.col("ScenarioSpend") > 0
    pts = (scenarios.groupBy("CampaignId", "ScenarioSpend")
           .agg(F.max(F.struct("ScenarioFactor", "PredictedRevenue", "PredictedConversions")).alias("_p"))
           .select("CampaignId", F.struct(
               F.col("ScenarioSpend").alias("s"),
               F.when(live, F.col("_p.PredictedRevenue")).otherwise(0.0).alias("r"),
               F.when(live, F.col("_p.PredictedConversions")).otherwise(0.0).alias("c")).alias("pt")))
    return pts.groupBy("CampaignId").agg(F.array_sort(F.collect_list("pt")).alias("Curve"))


_INTERP = """
CASE
  WHEN p <= 0 OR Curve IS NULL OR size(Curve) = 0 THEN named_struct('r', 0D, 'c', 0D)
  WHEN size(Curve) = 1 OR p <= Curve[0].s THEN named_struct('r', Curve[0].r, 'c', Curve[0].c)
  WHEN p >= Curve[size(Curve) - 1].s THEN
       named_struct('r', Curve[size(Curve) - 1].r, 'c', Curve[size(Curve) - 1].c)
  ELSE aggregate(
       filter(sequence(0, size(Curve) - 2), i -> Curve[i].s <= p AND p <= Curve[i + 1].s),
       CAST(NULL AS STRUCT<r: DOUBLE, c: DOUBLE>),
       (acc, i) -> coalesce(acc, named_struct(
           'r', Curve[i].r + (Curve[i + 1].r - Curve[i].r) * (p - Curve[i].s) / (Curve[i + 1].s - Curve[i].s),
           'c', Curve[i].c + (Curve[i + 1].c - Curve[i].c) * (p - Curve[i].s) / (Curve[i + 1].s - Curve[i].s))))
END
"""


def plan_interpolation(plan: DataFrame, curves: DataFrame, carried: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Predicted revenue, conversions and ROAS of each planned budget on its campaign's curve.

    The columns ``carried`` of the plan are kept.
    """
    j = plan.join(curves, "CampaignId", "left").withColumn("p", F.col("PlannedBudget"))
    j = j.withColumn("_v", F.expr(_INTERP))
    has = F.col("Curve").isNotNull() & (F.size("Curve") > 0)
    lo = F.col("Curve")[0]["s"]
    hi = F.element_at("Curve", -1)["s"]
    live = F.col("p") > 0
    rev = F.when(live, F.col("_v.r")).otherwise(0.0)
    return j.select(*carried, "CampaignId", "PlannedBudget", rev.alias("PlannedRevenue"),
                    F.when(live, F.col("_v.c")).otherwise(0.0).alias("PlannedConversions"),
                    F.when(live, rev / F.col("p")).otherwise(0.0).alias("PlannedROAS"),
                    F.when(has, (F.col("p") < 0.9 * lo) | (F.col("p") > 1.1 * hi)).otherwise(False)
                    .alias("OutsideRange"))


def plan_totals(interpolated: DataFrame, plan: DataFrame) -> DataFrame:
    j = interpolated.join(plan.select("request_id", "CampaignId", "CurrentSpend"), ["request_id", "CampaignId"])
    g = j.groupBy("request_id").agg(
        F.sum("CurrentSpend").alias("TotalCurrent"), F.sum("PlannedBudget").alias("TotalPlanned"),
        F.sum("PlannedRevenue").alias("TotalRevenue"), F.sum("PlannedConversions").alias("TotalConversions"),
        F.count_if("OutsideRange").alias("OutsideCount"))
    return g.select("request_id", "TotalCurrent", "TotalPlanned", "TotalRevenue", "TotalConversions",
                    F.when(F.col("TotalPlanned") > 0, F.col("TotalRevenue") / F.col("TotalPlanned"))
                    .otherwise(0.0).alias("PortfolioROAS"),
                    F.when(F.col("TotalCurrent") > 0,
                           (F.col("TotalPlanned") - F.col("TotalCurrent")) / F.col("TotalCurrent") * 100)
                    .otherwise(0.0).alias("BudgetChangePct"),
                    "OutsideCount")


def plan_curve(interpolated: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each planned budget next to every point of its campaign's scenario curve.

    ``interpolated`` carries CurrentSpend.  A curve has one point per budget factor (five).
    """
    points = scenarios.select("CampaignId", "ScenarioFactor", "ScenarioSpend", "PredictedConversions",
                              "PredictedRevenue", "PredictedProfit", "PredictedROAS")
    return interpolated.join(points, "CampaignId").select(
        "request_id", *points.columns, "CurrentSpend", "PlannedBudget", "PlannedConversions", "PlannedRevenue",
        (F.col("PlannedRevenue") - F.col("PlannedBudget")).alias("PlannedProfit"), "PlannedROAS", "OutsideRange")
