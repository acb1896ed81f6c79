"""Run reports: metrics in long form, the decision trace and dashboard views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.config import PackConfig, RoutingConfig
from supplyplan.functions.numeric import round_even, settle

DEMAND_AGENT = "Demand Intelligence"
PACK_AGENT = "Pack Size Optimization"
FINANCE_AGENT = "Financial Impact"
PRODUCTION_AGENT = "Production Planning"
DISPATCH_AGENT = "Dispatch Optimization"


def _long(summary: DataFrame, agent: str, metrics) -> DataFrame:
    """Unpivot a one-row summary into ``Agent, Metric, Value, ValueText``; null values give no row."""
    return (
        summary.select(*[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot([], list(metrics), "Metric", "Value")
        .where(F.col("Value").isNotNull())
        .select(F.lit(agent).alias("Agent"), "Metric", "Value", F.lit(None).cast("string").alias("ValueText"))
    )


def run_metrics(
    demand_summary: DataFrame,
    velocity_counts: DataFrame,
    financial_summary: DataFrame | None,
    production_summary: DataFrame,
    routing_summary: DataFrame | None,
    active_scenario: str = "base",
) -> DataFrame:
    """All stage metrics of a run, one row per stage and metric (17 for a full run); skipped stages have none."""
    parts = [
        _long(demand_summary, DEMAND_AGENT, ["Global_Test_WAPE", "Global_Test_MAE", "SKUs_Forecasted", "Excluded_SKUs", "RF_Win_Rate"]),
        _long(velocity_counts, PACK_AGENT, ["fast_movers", "medium_movers", "slow_movers"]),
        _long(production_summary, PRODUCTION_AGENT, ["plants_analysed", "avg_target_utilisation"]),
    ]
    if financial_summary is not None:
        active = financial_summary.where(F.col("Scenario") == active_scenario)
        scenario_row = active.select(
            F.lit(FINANCE_AGENT).alias("Agent"),
            F.lit("Scenario").alias("Metric"),
            F.lit(None).cast("double").alias("Value"),
            F.col("Scenario").alias("ValueText"),
        )
        parts += [scenario_row, _long(active, FINANCE_AGENT, ["Revenue_Change_Pct", "Operating_Contribution_Change_Pct"])]
    if routing_summary is not None:
        names = ["total_plants", "average_network_hops", "average_path_cost", "total_candidate_routes_evaluated"]
        parts.append(_long(routing_summary, DISPATCH_AGENT, names))
    return reduce(DataFrame.unionByName, parts)


def _pct1(c) -> F.Column:
    return F.format_string("%.1f", round_even(c, 1))


def _plain_number(c) -> F.Column:
    """A number rounded to 6 decimals, without trailing zeros but for one (``150.0``, ``178.5``)."""
    return F.regexp_replace(F.format_string("%.6f", round_even(c, 6)), r"(\.\d+?)0+$", "$1")


def decision_log(
    selection: DataFrame,
    packs: DataFrame,
    routes: DataFrame | None,
    pack_cfg: PackConfig = PackConfig(),
    routing_cfg: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """One explanation per model choice, pack recommendation and, where routes were planned, route choice."""
    models = selection.select(
        F.lit("Demand Intelligence").alias("agent"),
        F.format_string("Model Selection (%s)", F.col("SkuId")).alias("action"),
        F.format_string(
            "Selected %s (WAPE: %s%%) because validation WAPE was lower than %s (WAPE: %s%%).",
            F.col("SelectedModel"),
            _pct1(F.col("Validation_WAPE")),
            F.coalesce(F.col("RunnerUp"), F.lit("None")),
            _pct1(F.coalesce(F.col("RunnerUp_WAPE"), F.lit(0.0))),
        ).alias("details"),
    )
    pack_rows = packs.select(
        F.lit(PACK_AGENT).alias("agent"),
        F.format_string("Pack Size Recommendation (%s)", F.col("SkuId")).alias("action"),
        F.format_string(
            f"Selected %d units because it satisfies MOQ {pack_cfg.moq} and case multiple {pack_cfg.case_size}.",
            F.col("RecommendedPackQty"),
        ).alias("details"),
    )
    if routes is None:
        return models.unionByName(pack_rows)
    threshold = f"{routing_cfg.capacity_threshold:g}"
    route_rows = routes.select(
        F.lit(DISPATCH_AGENT).alias("agent"),
        F.format_string("Route Selection (%s -> %s)", F.col("Source"), F.col("Destination")).alias("action"),
        F.format_string(
            f"Selected %s out of %d candidates. Cost: %s. Capacity > {threshold} requirement met: %s. Reason: %s.",
            F.col("Selected_Route"),
            F.col("Candidate_Route_Count"),
            _plain_number(F.col("Path_Cost")),
            F.when(F.col("Capacity_Feasibility"), F.lit("True")).otherwise(F.lit("False")),
            F.col("Selection_Reason"),
        ).alias("details"),
    )
    return models.unionByName(pack_rows).unionByName(route_rows)


def skip_notes(eligibility: DataFrame) -> DataFrame:
    """One trace row per SKU left out of forecasting for lack of history."""
    return eligibility.where(~F.col("Eligible")).select(
        F.lit(DEMAND_AGENT).alias("agent"),
        F.format_string("Skipped (%s)", F.col("SkuId")).alias("action"),
        F.format_string(
            "Insufficient history: %d rows, %d required.", F.col("Rows"), F.col("Required")
        ).alias("details"),
    )


def skipped_stages(spark: SparkSession, reasons: dict[str, str]) -> DataFrame:
    """One trace row per stage that a run left out, with the data it lacked."""
    rows = [(agent, "Stage skipped", f"The input has {reason}.") for agent, reason in reasons.items()]
    return spark.createDataFrame(rows, "agent string, action string, details string")


def kpi_overview(metrics: DataFrame) -> DataFrame:
    """Headline figures of a run at 1 dp; a missing metric gives null."""

    def value(agent: str, metric: str) -> F.Column:
        hit = (F.col("Agent") == agent) & (F.col("Metric") == metric)
        return F.max(F.when(hit, F.col("Value")))

    return metrics.agg(
        F.max(F.when((F.col("Agent") == FINANCE_AGENT) & (F.col("Metric") == "Scenario"), F.col("ValueText"))).alias(
            "Scenario"
        ),
        round_even(value(FINANCE_AGENT, "Operating_Contribution_Change_Pct"), 1).alias("Contribution_Change_Pct"),
        round_even(value(FINANCE_AGENT, "Revenue_Change_Pct"), 1).alias("Revenue_Change_Pct"),
        round_even(value(DISPATCH_AGENT, "average_network_hops"), 1).alias("Average_Network_Hops"),
        round_even(value(DEMAND_AGENT, "Global_Test_WAPE"), 1).alias("Global_Test_WAPE"),
    )


def top_contribution_skus(bridge: DataFrame, n: int = 10) -> DataFrame:
    """Per scenario, the ``n`` SKUs with the largest change in contribution (%), ties by SKU.

    A rank filter over a window lets Spark keep only the top ``n`` per
    scenario within each partition before the shuffle.
    """
    pct = F.col("Operating_Contribution_Change_Pct")
    w = Window.partitionBy("Scenario").orderBy(settle(pct, 6).desc(), F.col("SkuId").asc())
    return (
        bridge.where(pct.isNotNull())
        .withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= n)
        .select("Scenario", F.col("Rank").cast("int").alias("Rank"), "SkuId", "Operating_Contribution_Change_Pct", "Total_Contribution_Change")
    )


def forecast_drilldown(forecast: DataFrame, facts: DataFrame, sku: str) -> DataFrame:
    """One SKU's test forecast and band beside its actual sales, in date order."""
    actual = facts.where(F.col("SkuId") == sku).select("Date", F.col("SalesOrderQty").alias("Actual"))
    return (
        forecast.where(F.col("SkuId") == sku)
        .join(actual, "Date", "left")
        .select("Date", "SkuId", "Actual", "ForecastQty", "CI_Lower", "CI_Upper", "SelectedModel")
        .orderBy("Date")
    )


def plan_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per SKU, how its model, velocity class and pack differ between two plans.

    Each plan holds ``SkuId``, ``Model``, ``Class`` and ``Pack``.
    """
    values = ("Model", "Class", "Pack")
    sides = {
        side: plan.select("SkuId", F.lit(True).alias(f"_{side}"), *(F.col(v).alias(f"{v}_{side}") for v in values))
        for side, plan in (("Before", before), ("After", after))
    }
    equal = [F.col(f"{v}_Before").eqNullSafe(F.col(f"{v}_After")) for v in values]
    change = (
        F.when(F.col("_Before").isNull(), "new")
        .when(F.col("_After").isNull(), "dropped")
        .when(equal[0] & equal[1] & equal[2], "same")
        .otherwise("changed")
    )
    joined = sides["Before"].join(sides["After"], "SkuId", "full_outer")
    return joined.select("SkuId", change.alias("Change"), *(f"{v}_{side}" for v in values for side in ("Before", "After")))
