"""The split of today's total spend over the campaigns that promises the highest profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.operators.scenarios import RESPONSE_ELASTICITY

PRICES = 100  # marginal returns that one pass over the campaigns tries
PRECISION = 1e-12


def budget_ranges(scenarios: DataFrame) -> DataFrame:
    """Per campaign its current spend and revenue, and the lowest and highest factor that was tested."""
    return scenarios.groupBy("CampaignId").agg(
        F.max("CurrentSpend").alias("CurrentSpend"),
        F.max(F.when(F.bround("ScenarioFactor", 4) == 1.0, F.col("PredictedRevenue"))).alias("_revenue"),
        F.min("ScenarioFactor").alias("_low"), F.max("ScenarioFactor").alias("_high"))


def best_factor(price: F.Column, elasticity: float) -> F.Column:
    """The share of its spend at which a campaign's next unit of budget brings ``price``, within its range."""
    free = F.pow(elasticity * F.col("_revenue") / F.col("CurrentSpend") / price, 1 / (1 - elasticity))
    return F.when(F.col("_revenue") > 0, F.least(F.greatest(free, F.col("_low")), F.col("_high"))).otherwise(F.col("_low"))


def common_return(campaigns: DataFrame, elasticity: float) -> float:
    """The least marginal return, from 1 on, at which the campaigns together spend no more than today.

    Total spend falls as the asked return rises.  Every pass sums it for ``PRICES`` returns at once and
    keeps the interval where it crosses today's total, so the driver only sees that many sums.
    """
    first = elasticity * F.col("_revenue") / F.col("CurrentSpend") * F.pow("_low", elasticity - 1)
    total, spent, highest = campaigns.agg(
        F.sum("CurrentSpend"), F.sum(F.col("CurrentSpend") * best_factor(F.lit(1.0), elasticity)), F.max(first)).first()
    if total is None or spent <= total:
        return 1.0
    low, high = 1.0, highest  # at the highest return every campaign is at its lowest budget
    while high / low > 1 + PRECISION:
        step = (high / low) ** (1 / PRICES)
        tried = F.explode(F.array(*[F.lit(low * step ** i) for i in range(1, PRICES)])).alias("_price")
        sums = (campaigns.select("*", tried).groupBy("_price")
                .agg(F.sum(F.col("CurrentSpend") * best_factor(F.col("_price"), elasticity)).alias("_spent")).collect())
        low = max([low, *(row._price for row in sums if row._spent > total)])
        high = min([high, *(row._price for row in sums if row._spent <= total)])
    return high


def portfolio_optimum(scenarios: DataFrame, elasticity: float = RESPONSE_ELASTICITY) -> DataFrame:
    """Budgets with the highest expected profit that together cost no more than today.

    Revenue grows with budget ** ``elasticity``, so at the optimum the next unit of budget brings
    the same return in every campaign that is strictly inside its tested range.  Campaigns
    without spend have no curve: all their figures are 0.
    """
    ranges = budget_ranges(scenarios)
    live = F.col("CurrentSpend") > 0
    price = common_return(ranges.filter(live), elasticity)
    factor = F.col("_factor")
    chosen = ranges.withColumn("_factor", F.when(live, best_factor(F.lit(price), elasticity)))
    revenue = F.col("_revenue") * F.pow(factor, elasticity)
    figures = {"OptimalBudget": F.col("CurrentSpend") * factor, "ExpectedRevenue": revenue,
               "ExpectedProfit": revenue - F.col("CurrentSpend") * factor,
               "MarginalReturn": elasticity * F.try_divide(F.col("_revenue"), F.col("CurrentSpend")) * F.pow(factor, elasticity - 1)}
    return chosen.select("CampaignId", "CurrentSpend", *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in figures.items()])
