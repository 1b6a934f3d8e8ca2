"""Decision rules: actions, confidence, guardrails, spikes, allocation, risk, classes, rankings.

Every operator is row-wise (``when`` chains) or a keyed join; portfolio-wide figures
are one-row aggregates joined back (broadcast of one row), never unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens import DEFAULT_ROAS_TARGET
from budgetlens.functions.columns import action_canonical
from budgetlens.operators.ordering import ranked_within

T = DEFAULT_ROAS_TARGET
SLACK = 1e-9  # budget ratios this close to a limit count as equal to it, so rounding decides nothing


def scenario_action(target: float = T) -> F.Column:
    """The action that a chosen scenario row stands for."""
    cs, rb = F.col("CurrentSpend"), F.col("ScenarioSpend")
    r = F.try_divide(rb, cs)
    return (F.when(cs <= 0, "Review")
            .when((F.col("PredictedConversions") <= 0) & (rb < cs), "Pause / Review")
            .when((r >= 1.15 - SLACK) & (F.col("PredictedROAS") >= 0.9 * target), "Increase Budget")
            .when(r >= 1.15 - SLACK, "Increase Budget With ROAS Risk")
            .when(r <= 0.85 + SLACK, "Reduce Budget")
            .otherwise("Maintain"))


def budget_actions(best: DataFrame, target: float = T) -> DataFrame:
    cs, rb = F.col("CurrentSpend"), F.col("ScenarioSpend")
    change = rb - cs
    return best.select(
        "CampaignId", "CurrentSpend", rb.alias("RecommendedBudget"), "PredictedROAS", "PredictedConversions",
        scenario_action(target).alias("RecommendedAction"), change.alias("BudgetChange"),
        F.when(cs > 0, change / cs * 100).otherwise(0.0).alias("BudgetChangePct"))


def training_history(fact: DataFrame) -> DataFrame:
    """Training rows per CampaignId without building them: every fact row but the campaign's last."""
    return fact.groupBy("CampaignId").agg((F.count("*") - 1).alias("HistoryRows"))


def model_confidence(fact: DataFrame, history: DataFrame, r2_conversions: float,
                     r2_revenue: float) -> DataFrame:
    """History rows per campaign and the clipped mean model R2 -> High / Medium / Low.

    ``history`` has CampaignId and HistoryRows (training rows of the campaign).
    """
    clip = lambda x: max(-1.0, min(1.0, x))
    model_r2 = (clip(r2_conversions) + clip(r2_revenue)) / 2.0
    ids = fact.select("CampaignId").distinct()
    j = ids.join(history.select("CampaignId", F.col("HistoryRows").alias("_h")), "CampaignId", "left")
    h = F.coalesce(F.col("_h"), F.lit(0)).cast("long")
    level = (F.when((h >= 20) & F.lit(model_r2 >= 0.60), "High")
             .when((h >= 10) & F.lit(model_r2 >= 0.30), "Medium").otherwise("Low"))
    return j.select("CampaignId", h.alias("HistoryRows"), F.lit(model_r2).alias("ModelR2"),
                    level.alias("ConfidenceLevel"))


def confidence_guardrail(actions: DataFrame, confidence: DataFrame, target: float = T) -> DataFrame:
    """Low-confidence recommendations made conservative; others keep their action."""
    j = actions.join(confidence.select("CampaignId", "ConfidenceLevel"), "CampaignId", "left")
    a, cs, rb = F.col("RecommendedAction"), F.col("CurrentSpend"), F.col("RecommendedBudget")
    guarded = (F.when(cs <= 0, "Review")
               .when(F.col("PredictedConversions") <= 0, "Pause / Review")
               .when(a == "Reduce Budget", a)
               .when(a.isin("Maintain", "Pause / Review", "Review"), a)
               .when(a.startswith("Increase"),
                     F.when((F.col("PredictedROAS") >= 1.10 * target) & (F.try_divide(rb, cs) <= 1.25 + SLACK),
                            "Increase Budget").otherwise("Maintain"))
               .otherwise("Review"))
    low = F.coalesce(F.col("ConfidenceLevel") == "Low", F.lit(False))
    return j.select("CampaignId", "ConfidenceLevel", a.alias("ModelRecommendedAction"),
                    F.when(low, guarded).otherwise(a).alias("RecommendedAction"),
                    "RecommendedBudget", low.alias("GuardrailApplied"))


def budget_spike_flag(actions: DataFrame, threshold: float = 0.50) -> DataFrame:
    cs, rb = F.col("CurrentSpend"), F.col("RecommendedBudget")
    r = F.when(cs > 0, (rb - cs) / cs).otherwise(0.0)
    return actions.select("CampaignId", r.alias("BudgetChangeRatio"), (r > threshold + SLACK).alias("BudgetSpike"))


def budget_clamp(actions: DataFrame, max_decrease: float = 0.5, max_increase: float = 0.5) -> DataFrame:
    cs, ob = F.col("CurrentSpend"), F.col("RecommendedBudget")
    g = F.when(cs > 0, F.least(F.greatest(ob, cs * (1 - max_decrease)), cs * (1 + max_increase))).otherwise(0.0)
    return actions.select("CampaignId", "CurrentSpend", ob.alias("OriginalBudget"), g.alias("GuardedBudget"),
                          (F.abs(g - ob) > 0.01).alias("BudgetGuardrailApplied"))


def portfolio_allocation(recs: DataFrame) -> DataFrame:
    """Share of recommended budgets x current total, rounded to cents, total kept exactly.

    ``recs`` has CampaignId, CurrentSpend, RecommendedBudget.  The rounding residual
    goes to the row with the largest rounded budget (ties: smallest CampaignId); that
    row is found by a one-row aggregation, not by sorting the table.
    """
    totals = recs.agg(F.coalesce(F.sum("CurrentSpend"), F.lit(0.0)).alias("_tc"),
                      F.coalesce(F.sum("RecommendedBudget"), F.lit(0.0)).alias("_tr"))
    j = recs.crossJoin(F.broadcast(totals))
    share = F.when(F.col("_tr") <= 0, F.col("CurrentSpend")).otherwise(
        F.col("RecommendedBudget") / F.col("_tr") * F.col("_tc"))
    j = j.withColumn("_r", F.when(F.col("_tc") <= 0, F.lit(0.0)).otherwise(F.bround(share, 2)))
    fix = (j.agg(F.first("_tc").alias("_tc"), F.sum("_r").alias("_sr"),
                 F.max(F.struct("_r", (-F.col("CampaignId")).alias("_nid"))).alias("_top"))
           .select((-F.col("_top._nid")).alias("_fix_id"),
                   F.when(F.col("_tc") > 0, F.bround(F.col("_tc") - F.col("_sr"), 2)).otherwise(0.0)
                   .alias("_resid")))
    j = j.crossJoin(F.broadcast(fix))
    alloc = F.when(F.col("CampaignId") == F.col("_fix_id"), F.bround(F.col("_r") + F.col("_resid"), 2)
                   ).otherwise(F.col("_r"))
    j = j.withColumn("OptimizedPortfolioBudget", alloc)
    change = F.col("OptimizedPortfolioBudget") - F.col("CurrentSpend")
    return j.select("CampaignId", "CurrentSpend", "RecommendedBudget", "OptimizedPortfolioBudget",
                    change.alias("PortfolioBudgetChange"),
                    F.when(F.col("CurrentSpend") > 0, F.bround(change / F.col("CurrentSpend") * 100, 2))
                    .otherwise(0.0).alias("PortfolioBudgetChangePct"))


CONFIDENCE_SCORE = {"High": 0.90, "Medium": 0.65, "Low": 0.35}


def confidence_score(level) -> F.Column:
    """Numeric confidence of a level label (null for unknown labels)."""
    c = F.col(level) if isinstance(level, str) else level
    out = None
    for name, value in CONFIDENCE_SCORE.items():
        out = F.when(c == name, value) if out is None else out.when(c == name, value)
    return out


def recommendation_risk(guardrail: DataFrame, actions: DataFrame, spikes: DataFrame,
                        confidence: DataFrame, target: float = T) -> DataFrame:
    j = (guardrail.select("CampaignId", "ConfidenceLevel", "RecommendedAction")
         .join(actions.select("CampaignId", "PredictedROAS", "CurrentSpend"), "CampaignId", "left")
         .join(spikes.select("CampaignId", "BudgetSpike"), "CampaignId", "left")
         .join(confidence.select("CampaignId", "HistoryRows"), "CampaignId", "left"))
    conf = confidence_score("ConfidenceLevel")
    roas = F.col("PredictedROAS")
    spike = F.coalesce(F.col("BudgetSpike"), F.lit(False))
    active = (F.col("CurrentSpend") > 0) & (roas > 0) & (F.coalesce(F.col("HistoryRows"), F.lit(0)) > 0)
    active = F.coalesce(active, F.lit(False))
    level = (F.when(~active, "insufficient")
             .when((roas < 0.8 * target) | (conf < 0.5) | spike, "high")
             .when(roas >= target, "low").otherwise("medium"))
    score = (F.greatest(F.lit(0.0), (target - roas) / target) * 100 + F.when(spike, 25.0).otherwise(0.0)
             + 20 * (1 - conf))
    return j.select("CampaignId", conf.alias("Confidence"), level.alias("RiskLevel"),
                    F.when(active, score).otherwise(0.0).alias("RiskScore"),
                    action_canonical("RecommendedAction").alias("ActionCanonical"),
                    "PredictedROAS")


def action_summary(risk: DataFrame) -> DataFrame:
    a = risk.agg(
        F.count("*").alias("Campaigns"),
        *[F.count_if(F.col("ActionCanonical") == k).alias(f"{k.capitalize()}Count")
          for k in ("increase", "reduce", "maintain", "review")],
        F.count_if(F.col("RiskLevel") == "high").alias("HighRiskCount"),
        F.count_if(F.col("RiskLevel") == "medium").alias("MediumRiskCount"),
        F.count_if(F.col("Confidence") >= 0.80).alias("HighConfidenceCount"))
    return a.withColumn("HighConfidenceShare",
                        F.when(F.col("Campaigns") > 0, F.col("HighConfidenceCount") / F.col("Campaigns"))
                        .otherwise(0.0))


def top_n(df: DataFrame, order: list, n: int, rank_col: str = "Rank") -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank (a top-k, then a window over n rows)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_risks(risk: DataFrame, n: int = 3) -> DataFrame:
    order = [F.desc("RiskScore"), F.asc("PredictedROAS"), F.asc("CampaignId")]
    r = top_n(risk.filter(F.col("RiskLevel") != "insufficient"), order, n)
    return r.select("Rank", "CampaignId", "RiskScore", "PredictedROAS", "RiskLevel")


def decision_rows(guardrail: DataFrame, actions: DataFrame, uplift: DataFrame, spikes: DataFrame,
                  confidence: DataFrame) -> DataFrame:
    """The built decision rows: final action plus the inputs every later rule needs."""
    return (guardrail.select("CampaignId", "ConfidenceLevel", "ModelRecommendedAction", "RecommendedAction",
                             "RecommendedBudget", "GuardrailApplied")
            .join(actions.select("CampaignId", "CurrentSpend", "PredictedROAS", "PredictedConversions",
                                 "BudgetChange", "BudgetChangePct"), "CampaignId", "left")
            .join(uplift.select("CampaignId", "ScenarioFactor", "RevenueUplift", "ProfitUplift",
                                "ConversionUplift", "RevenueUpliftPct"), "CampaignId", "left")
            .join(spikes.select("CampaignId", "BudgetChangeRatio", "BudgetSpike"), "CampaignId", "left")
            .join(confidence.select("CampaignId", "HistoryRows", "ModelR2"), "CampaignId", "left"))


def recommendation_classes(rows: DataFrame, target: float = T) -> DataFrame:
    a = F.lower(F.coalesce(F.col("RecommendedAction"), F.lit("")))
    c = F.coalesce(F.col("BudgetChangePct"), F.lit(0.0))
    has = lambda w: F.instr(a, w) > 0
    safe = (F.col("PredictedROAS") >= target) & F.lit(target > 0)
    cls = (F.when(has("review"), "review").when(has("reduce"), "decrease").when(has("maintain"), "maintain")
           .when(has("increase") | (c > 0), F.when(F.coalesce(safe, F.lit(False)), "safe").otherwise("risky"))
           .when(c < 0, "decrease").otherwise("maintain"))
    conf = F.col("ConfidenceLevel")
    pts = (F.when(conf == "High", 2).when(conf == "Medium", 1).otherwise(0)
           + F.when(F.abs(c) >= 25, 2).when(F.abs(c) >= 10, 1).otherwise(0)
           + F.when(F.col("RevenueUplift") > 0, 1).otherwise(0)
           + F.when(F.col("ProfitUplift") > 0, 1).otherwise(0))
    out = rows.withColumn("Class", cls)
    pts = pts + F.when(F.col("Class") == "safe", 2).when(F.col("Class") == "risky", -1).otherwise(0)
    out = out.withColumn("PriorityPoints", pts.cast("int"))
    pri = (F.when(F.col("Class") == "review", "LOW").when(F.col("PriorityPoints") >= 6, "HIGH")
           .when(F.col("PriorityPoints") >= 3, "MEDIUM").otherwise("LOW"))
    return out.withColumn("Priority", pri)


RISK_PARTS = ["roas_gap", "budget_change", "spike", "confidence", "no_spend", "risk_action",
              "revenue_drop", "profit_drop"]


def recommendation_risk_points(rows: DataFrame, target: float = T) -> DataFrame:
    c = F.coalesce(F.col("BudgetChangePct"), F.lit(0.0))
    roas = F.coalesce(F.col("PredictedROAS"), F.lit(0.0))
    parts = {
        "roas_gap": F.least(F.lit(35), F.floor(F.greatest(F.lit(0.0), (target - roas) / target * 100)).cast("int")),
        "budget_change": F.when(c >= 50, 25).when(c >= 25, 15).otherwise(0),
        "spike": F.when(F.coalesce(F.col("BudgetSpike"), F.lit(False)), 15).otherwise(0),
        "confidence": F.when(F.col("ConfidenceLevel") == "Low", 20)
        .when(F.col("ConfidenceLevel") == "Medium", 10).otherwise(0),
        "no_spend": F.when(F.coalesce(F.col("CurrentSpend"), F.lit(0.0)) <= 0, 15).otherwise(0),
        "risk_action": F.when(F.instr(F.lower(F.coalesce(F.col("RecommendedAction"), F.lit(""))), "risk") > 0, 15)
        .otherwise(0),
        "revenue_drop": F.when(F.col("RevenueUplift") < 0, 15).otherwise(0),
        "profit_drop": F.when(F.col("ProfitUplift") < 0, 15).otherwise(0),
    }
    total = parts["roas_gap"]
    for k in RISK_PARTS[1:]:
        total = total + parts[k]
    reasons = F.array_compact(F.array(*[F.when(parts[k] != 0, F.lit(k)) for k in RISK_PARTS]))
    return rows.select("*", F.least(total, F.lit(100)).cast("int").alias("RiskScore100"),
                       reasons.alias("Reasons"))


def risk_ranking(points: DataFrame, n: int = 10) -> DataFrame:
    """``points`` carries RiskScore100, BudgetChangePct and Class."""
    order = [F.desc("RiskScore100"), F.desc(F.abs("BudgetChangePct")), F.asc("CampaignId")]
    r = top_n(points.filter(F.col("RiskScore100") > 0), order, n)
    return r.select("Rank", "CampaignId", "RiskScore100", "BudgetChangePct", "Class")


RANKING_METRICS = [("revenue_uplift", "RevenueUplift", True), ("profit_uplift", "ProfitUplift", True),
                   ("conversion_uplift", "ConversionUplift", True), ("roas_best", "PredictedROAS", True),
                   ("roas_worst", "PredictedROAS", False)]


def metric_ranking(rows: DataFrame, n: int = 10) -> DataFrame:
    out = None
    for name, column, desc in RANKING_METRICS:
        v = rows.select("CampaignId", F.coalesce(F.col(column), F.lit(0.0)).alias("Value"))
        order = [F.desc("Value") if desc else F.asc("Value"), F.asc("CampaignId")]
        part = top_n(v, order, n).select(F.lit(name).alias("Metric"), "Rank", "CampaignId", "Value")
        out = part if out is None else out.unionByName(part)
    return out


def metric_ranking_by_class(classes: DataFrame) -> DataFrame:
    """Every recommendation's place within its class, per metric; values equal to six decimals tie by CampaignId."""
    metrics = F.array(*[
        F.struct(F.lit(name).alias("Metric"), F.coalesce(F.col(column), F.lit(0.0)).alias("Value"),
                 F.lit(-1.0 if desc else 1.0).alias("Sign")) for name, column, desc in RANKING_METRICS])
    rows = classes.select("Class", "CampaignId", F.inline(metrics))
    # Adding zero turns a negative zero into a plain one.
    place = F.struct((F.round("Value", 6) * F.col("Sign") + 0.0).alias("Value"), "CampaignId")
    rows = rows.select(F.struct("Class", "Metric").alias("List"), place.alias("Place"), "CampaignId", "Value")
    return ranked_within(rows, "List", "Place", "Rank").select("List.*", "Rank", "CampaignId", "Value")


CLASS_ORDER = ["safe", "risky", "maintain", "decrease", "review"]


def class_totals(classes: DataFrame) -> DataFrame:
    """``classes`` carries Class and the uplift columns (null counts as 0)."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return classes.groupBy("Class").agg(
        F.count("*").alias("Campaigns"), F.sum(z("RevenueUplift")).alias("RevenueUplift"),
        F.sum(z("ProfitUplift")).alias("ProfitUplift"), F.sum(z("ConversionUplift")).alias("ConversionUplift"))


def class_report(classes: DataFrame, per_class: int = 5) -> DataFrame:
    """Top rows of every class, classes in a fixed order, with class counts and uplift totals.

    Decreases are ordered by the size of the cut, other classes by the change, then
    priority points and profit uplift.  Each class is one top-k (a bounded ordered take
    per class) rather than a window over all rows of a class.
    """
    c = F.coalesce(F.col("BudgetChangePct"), F.lit(0.0))
    totals = class_totals(classes).select(
        "Class", F.col("Campaigns").alias("ClassCampaigns"), F.col("RevenueUplift").alias("ClassRevenueUplift"),
        F.col("ProfitUplift").alias("ClassProfitUplift"), F.col("ConversionUplift").alias("ClassConversionUplift"))
    parts = None
    for i, name in enumerate(CLASS_ORDER, start=1):
        key = F.abs(c) if name == "decrease" else c
        order = [key.desc(), F.desc("PriorityPoints"), F.desc_nulls_last("ProfitUplift"), F.asc("CampaignId")]
        part = top_n(classes.filter(F.col("Class") == name), order, per_class, "ClassRank").withColumn(
            "ClassOrder", F.lit(i))
        parts = part if parts is None else parts.unionByName(part)
    return (parts.join(F.broadcast(totals), "Class")  # at most five rows
            .select("ClassOrder", "Class", "ClassRank", "CampaignId", "RecommendedAction", "BudgetChangePct",
                    "PredictedROAS", "RevenueUplift", "ProfitUplift", "Priority", "PriorityPoints", "ClassCampaigns",
                    "ClassRevenueUplift", "ClassProfitUplift", "ClassConversionUplift"))


def portfolio_totals(allocation: DataFrame, actions: DataFrame, guardrail: DataFrame, spikes: DataFrame,
                     best: DataFrame, category_summary: DataFrame) -> DataFrame:
    j = (allocation.select("CampaignId", "CurrentSpend", "OptimizedPortfolioBudget", "RecommendedBudget")
         .join(guardrail.select("CampaignId", "RecommendedAction", "ConfidenceLevel"), "CampaignId", "left")
         .join(spikes.select("CampaignId", "BudgetSpike"), "CampaignId", "left")
         .join(best.select("CampaignId", "PredictedRevenue"), "CampaignId", "left"))
    a = j.agg(
        F.count("*").alias("Campaigns"),
        F.coalesce(F.sum("CurrentSpend"), F.lit(0.0)).alias("TotalCurrentSpend"),
        F.coalesce(F.sum("OptimizedPortfolioBudget"), F.lit(0.0)).alias("TotalAllocated"),
        F.coalesce(F.sum("PredictedRevenue"), F.lit(0.0)).alias("TotalPredictedRevenue"),
        F.coalesce(F.sum("RecommendedBudget"), F.lit(0.0)).alias("_trb"),
        F.count_if(F.col("RecommendedAction").startswith("Increase")).alias("IncreaseActions"),
        F.count_if(F.col("RecommendedAction") == "Reduce Budget").alias("ReduceActions"),
        F.count_if(F.col("ConfidenceLevel") == "High").alias("HighConfidence"),
        F.count_if(F.col("ConfidenceLevel") == "Low").alias("LowConfidence"),
        F.count_if(F.coalesce(F.col("BudgetSpike"), F.lit(False))).alias("Spikes"))
    top = (category_summary.orderBy(F.desc("ROAS"), F.asc("Category"), F.asc("Season")).limit(1)
           .select(F.col("Category").alias("TopCategory"), F.col("Season").alias("TopSeason")))
    # A category summary may be empty; keep the one totals row then.
    out = a.join(top, F.lit(True), "left")
    return out.select("Campaigns", "TotalCurrentSpend", "TotalAllocated", "TotalPredictedRevenue",
                      F.when(F.col("_trb") != 0, F.col("TotalPredictedRevenue") / F.col("_trb")).otherwise(0.0)
                      .alias("PortfolioROAS"),
                      "IncreaseActions", "ReduceActions", "HighConfidence", "LowConfidence", "Spikes",
                      "TopCategory", "TopSeason")


def top_opportunities(risk: DataFrame, rows: DataFrame, best: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` active recommendations with the highest opportunity score (ties: higher ROAS).

    The opportunity score is the scenario score when present, else predicted profit, else
    the revenue uplift percentage.
    """
    from budgetlens.functions.columns import first_column

    j = (risk.filter(F.col("RiskLevel") != "insufficient").select("CampaignId", "PredictedROAS", "RiskLevel")
         .join(best.drop("PredictedROAS"), "CampaignId", "left")
         .join(rows.select("CampaignId", "RevenueUpliftPct"), "CampaignId", "left"))
    score = first_column(j, ["OptimizationScore", "Score", "PredictedProfit", "RevenueUpliftPct"])
    j = j.withColumn("OpportunityScore", F.coalesce(F.col(score).cast("double"), F.lit(0.0)))
    order = [F.desc("OpportunityScore"), F.desc("PredictedROAS"), F.asc("CampaignId")]
    return top_n(j, order, n).select("Rank", "CampaignId", "OpportunityScore", "PredictedROAS", "RiskLevel")


def confidence_from_history(history_rows, model_r2) -> F.Column:
    """Confidence from history length and model fit: High >= 90 rows and R2 >= 0.60,
    Medium >= 30 rows and R2 >= 0.30, else Low."""
    h = F.greatest(F.coalesce(F.col(history_rows).cast("double"), F.lit(0.0)), F.lit(0.0))
    r2 = F.coalesce(F.col(model_r2).cast("double"), F.lit(0.0))
    return F.when((h >= 90) & (r2 >= 0.60), "High").when((h >= 30) & (r2 >= 0.30), "Medium").otherwise("Low")
