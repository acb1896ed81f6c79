"""Financial scenarios: an annual operating-contribution bridge per SKU and scenario.

The baseline comes from each SKU's history averages (not the forecast) and
uses the scenario's own cost ratios, so every scenario has its own baseline.
Input percentages are fractions; published changes are percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.config import SCENARIO_DEFAULTS, FinanceConfig
from supplyplan.functions.numeric import round_even
from supplyplan.schemas import require_columns

PARAMETERS = tuple(SCENARIO_DEFAULTS)


def sku_history_averages(facts: DataFrame) -> DataFrame:
    """Unweighted per-SKU means over all fact rows, nulls skipped."""
    require_columns(facts, ("SkuId", "Price", "UnitCost", "SalesOrderQty", "OnHandQty"), "sku_history_averages")
    return facts.groupBy("SkuId").agg(
        F.avg("Price").alias("Baseline_Unit_Price"),
        F.avg("UnitCost").alias("Avg_Unit_Cost"),
        F.avg("SalesOrderQty").alias("Avg_Daily_Sales"),
        F.avg("OnHandQty").alias("Avg_OnHand"),
    )


def scenario_parameters(scenarios: DataFrame) -> DataFrame:
    """Every scenario with all parameters set; null or absent parameters take the defaults."""
    require_columns(scenarios, ("Scenario",), "scenario_parameters")
    cols = [F.col("Scenario")]
    for name, default in SCENARIO_DEFAULTS.items():
        kind = "boolean" if isinstance(default, bool) else "double"
        given = F.col(name).cast(kind) if name in scenarios.columns else F.lit(None).cast(kind)
        cols.append(F.coalesce(given, F.lit(default).cast(kind)).alias(name))
    return scenarios.select(*cols)


def scenario_inputs(averages: DataFrame, packs: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per SKU with both averages and a pack, and per scenario."""
    per_sku = averages.join(
        packs.select("SkuId", F.col("RecommendedPackQty").cast("double").alias("RecommendedPackQty")),
        "SkuId",
    )
    return per_sku.crossJoin(parameters.select("Scenario", *PARAMETERS)).select(
        "SkuId",
        "Scenario",
        "Baseline_Unit_Price",
        "Avg_Unit_Cost",
        "Avg_Daily_Sales",
        "Avg_OnHand",
        "RecommendedPackQty",
        *PARAMETERS,
    )


def contribution_table(inputs: DataFrame, cfg: FinanceConfig = FinanceConfig()) -> DataFrame:
    """Every baseline, scenario and bridge column for each ``(SkuId, Scenario)``."""
    c = F.col
    units = c("Avg_Daily_Sales") * float(cfg.days_per_year)
    price, cost = c("Baseline_Unit_Price"), c("Avg_Unit_Cost")
    df = inputs.withColumn("Baseline_Units", units)
    df = df.withColumns(
        {
            "Baseline_Revenue": c("Baseline_Units") * price,
            "Baseline_COGS": c("Baseline_Units") * cost * c("cogs_ratio"),
            "Baseline_Carrying_Cost": c("Avg_OnHand") * cost * c("carrying_cost_rate"),
            "Scenario_Units": c("Baseline_Units")
            * (1.0 + c("demand_uplift_pct"))
            * (1.0 + c("stockout_recovery_uplift_pct")),
        }
    )
    df = df.withColumns(
        {
            "Baseline_Overhead": c("Baseline_Revenue") * c("overhead_ratio"),
            "Scenario_Revenue": c("Scenario_Units") * price * (1.0 + c("pack_revenue_impact_pct")),
            "Volume_COGS": c("Scenario_Units") * cost * c("cogs_ratio"),
            "Scenario_Carrying_Cost": F.when(
                c("adopt_pack_recommendations"), (c("RecommendedPackQty") / 2.0) * cost * c("carrying_cost_rate")
            ).otherwise(c("Baseline_Carrying_Cost")),
        }
    )
    df = df.withColumns(
        {
            "Baseline_Operating_Contribution": c("Baseline_Revenue")
            - c("Baseline_COGS")
            - c("Baseline_Overhead")
            - c("Baseline_Carrying_Cost"),
            "Scenario_COGS": c("Volume_COGS") * c("pack_consolidation_benefit_multiplier"),
            "Scenario_Operating_Overhead": c("Scenario_Revenue") * c("overhead_ratio"),
        }
    )
    df = df.withColumns(
        {
            "Revenue_Effect": c("Scenario_Revenue") - c("Baseline_Revenue"),
            "COGS_Effect": c("Baseline_COGS") - c("Volume_COGS"),
            "Carrying_Cost_Effect": c("Baseline_Carrying_Cost") - c("Scenario_Carrying_Cost"),
            "Pack_Conversion_Effect": c("Volume_COGS") - c("Scenario_COGS"),
            "Overhead_Effect": c("Baseline_Overhead") - c("Scenario_Operating_Overhead"),
            "Scenario_Operating_Contribution": c("Scenario_Revenue")
            - c("Scenario_COGS")
            - c("Scenario_Operating_Overhead")
            - c("Scenario_Carrying_Cost"),
        }
    )
    total = (
        c("Revenue_Effect")
        + c("COGS_Effect")
        + c("Carrying_Cost_Effect")
        + c("Pack_Conversion_Effect")
        + c("Overhead_Effect")
    )
    base = c("Baseline_Operating_Contribution")
    pct = F.when(base == 0, F.lit(0.0)).otherwise(
        c("Total_Contribution_Change") / F.abs(F.when(base == 0, F.lit(1.0)).otherwise(base)) * 100.0
    )
    return df.withColumn("Total_Contribution_Change", total).withColumn("Operating_Contribution_Change_Pct", pct)


BASELINE_COLUMNS = (
    "SkuId",
    "Scenario",
    "Baseline_Units",
    "Baseline_Revenue",
    "Baseline_COGS",
    "Baseline_Overhead",
    "Baseline_Carrying_Cost",
    "Baseline_Operating_Contribution",
)

SCENARIO_COLUMNS = (
    "SkuId",
    "Scenario",
    "Scenario_Units",
    "Scenario_Revenue",
    "Volume_COGS",
    "Scenario_COGS",
    "Scenario_Operating_Overhead",
    "Scenario_Carrying_Cost",
)

BRIDGE_COLUMNS = (
    "SkuId",
    "Scenario",
    "Baseline_Units",
    "Baseline_Unit_Price",
    "Baseline_Revenue",
    "Demand_Uplift_Pct",
    "Stockout_Recovery_Uplift_Pct",
    "Pack_Revenue_Impact_Pct",
    "Scenario_Units",
    "Scenario_Revenue",
    "Scenario_COGS",
    "Scenario_Carrying_Cost",
    "Scenario_Operating_Overhead",
    "Baseline_Operating_Contribution",
    "Revenue_Effect",
    "COGS_Effect",
    "Carrying_Cost_Effect",
    "Pack_Conversion_Effect",
    "Overhead_Effect",
    "Scenario_Operating_Contribution",
    "Total_Contribution_Change",
    "Operating_Contribution_Change_Pct",
)


def baseline_contribution(inputs: DataFrame, cfg: FinanceConfig = FinanceConfig()) -> DataFrame:
    """Annual baseline units, revenue, costs and operating contribution."""
    return contribution_table(inputs, cfg).select(*BASELINE_COLUMNS)


def scenario_contribution(inputs: DataFrame, cfg: FinanceConfig = FinanceConfig()) -> DataFrame:
    """Scenario units, revenue and costs after uplifts, pack impact, consolidation and pack-based stock."""
    return contribution_table(inputs, cfg).select(*SCENARIO_COLUMNS)


def contribution_bridge(inputs: DataFrame, cfg: FinanceConfig = FinanceConfig()) -> DataFrame:
    """Five signed effects from baseline to scenario contribution, their total and the change in %."""
    table = contribution_table(inputs, cfg).withColumns(
        {
            "Demand_Uplift_Pct": F.col("demand_uplift_pct"),
            "Stockout_Recovery_Uplift_Pct": F.col("stockout_recovery_uplift_pct"),
            "Pack_Revenue_Impact_Pct": F.col("pack_revenue_impact_pct"),
        }
    )
    return table.select(*BRIDGE_COLUMNS)


def financial_summary(bridge: DataFrame) -> DataFrame:
    """Per scenario: change in summed revenue and summed contribution, in % at 2 dp."""
    sums = bridge.groupBy("Scenario").agg(
        F.sum("Baseline_Revenue").alias("r0"),
        F.sum("Scenario_Revenue").alias("r1"),
        F.sum("Baseline_Operating_Contribution").alias("c0"),
        F.sum("Scenario_Operating_Contribution").alias("c1"),
    )
    r0, c0 = F.col("r0"), F.col("c0")
    rev = F.when(r0 > 0, (F.col("r1") - r0) / F.when(r0 > 0, r0).otherwise(F.lit(1.0)) * 100.0).otherwise(0.0)
    con = F.when(F.coalesce(c0, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        (F.col("c1") - c0) / F.abs(F.when(c0 == 0, F.lit(1.0)).otherwise(c0)) * 100.0
    )
    return sums.select(
        "Scenario",
        round_even(rev, 2).alias("Revenue_Change_Pct"),
        round_even(con, 2).alias("Operating_Contribution_Change_Pct"),
    )
