"""A whole planning run: validate, plan every stage, write all result tables.

The run merges the fact rows into the fact table, checks keys before writing
any result, runs every stage it has data for, writes each result table as
``<stage>_<table>``, then the run metrics and the decision trace, and the
manifest last. Reused intermediate tables are checkpointed, so each is
computed once and a lost executor never forces the forest fits or the route
search to be redone.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from supplyplan.config import PlanConfig
from supplyplan.operators.quality import duplicate_fact_keys, duplicate_mapping_keys, require_empty
from supplyplan.plans import jobs, reports
from supplyplan.session import materialize, work_dir
from supplyplan.sources import results as res
from supplyplan.sources.facts import FactStore, quarantined, usable
from supplyplan.sources.wide import read_dataset

PRICE_COLUMNS = {"Price", "UnitCost", "OnHandQty"}

SKU_COLUMNS = (
    "SkuId",
    "SelectedModel",
    "Test_WAPE",
    "VelocityClass",
    "RecommendedPackQty",
    "CasesNeeded",
    "PlantId",
    "OptimalBatchSize_EOQ",
    "TargetDailyProduction",
    "CapacityFeasible",
)
PLAN_COLUMNS = ("SkuId", "Scenario", *SKU_COLUMNS[1:], "Scenario_Operating_Contribution", "Total_Contribution_Change")


@dataclass
class RunOutput:
    """A written result set ``out_dir``; ``tables_dir`` holds the tables of this run."""

    out_dir: str
    tables_dir: str
    tables: list[str]
    fmt: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return res.read_result(spark, self.tables_dir, name, self.fmt)


def sku_plan(metrics: DataFrame, packs: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per forecast SKU joining forecast quality, pack and schedule."""
    return (
        metrics.select("SkuId", "SelectedModel", "Test_WAPE")
        .join(packs.select("SkuId", "VelocityClass", "RecommendedPackQty", "CasesNeeded"), "SkuId")
        .join(
            schedule.select("SkuId", "PlantId", "OptimalBatchSize_EOQ", "TargetDailyProduction", "CapacityFeasible"),
            "SkuId",
        )
        .select(*SKU_COLUMNS)
    )


def supply_plan_run(
    spark: SparkSession,
    raw_facts: DataFrame,
    mappings: DataFrame | None,
    edges: DataFrame | None,
    scenarios: DataFrame | None,
    out_dir: str,
    cfg: PlanConfig = PlanConfig(),
    data_mode: str = "long",
    config_name: str = "default",
    fmt: str = "parquet",
    table_dir: str | None = None,
) -> RunOutput:
    """Plan from raw facts, mapping, network and scenarios and write the full result set to ``out_dir``.

    Facts with a ``LoadedAt`` are merged into the fact table at ``table_dir``
    (a fresh one by default), and the plan covers that whole table. Without
    scenarios or prices the finance stage is skipped, without edges the routing
    stage; the decision trace names skipped stages. A rerun into the same
    folder replaces the whole set once it has finished.
    """
    keep = materialize
    if "LoadedAt" in raw_facts.columns:
        store = FactStore(spark, table_dir or work_dir(spark, "fact-table"))
        store.merge(raw_facts)
        latest = store.latest()
    else:
        latest = keep(raw_facts)
    facts = usable(latest)
    # Keys must be unique before anything is written.
    require_empty(duplicate_fact_keys(facts), "fact table")
    repeated = None if mappings is None else keep(duplicate_mapping_keys(mappings))
    folder = f"run-{uuid.uuid4().hex[:12]}"
    tables_dir = f"{out_dir.rstrip('/')}/{folder}"
    written = []

    def publish(df: DataFrame, name: str) -> DataFrame:
        """Write a result table that later stages read again, computing it once.

        With a typed format the later stages read the written table itself;
        CSV would lose exact types, so there the table is checkpointed first.
        """
        if fmt == "csv":
            df = keep(df)
            written.append(res.write_table(df, tables_dir, name, fmt))
            return df
        written.append(res.write_table(df, tables_dir, name, fmt))
        return res.read_result(spark, tables_dir, name, fmt)

    demand = jobs.run_demand(facts, cfg.forecast, keep)
    forecast = publish(demand.forecast, "demand_intelligence_forecast_df")
    packs = jobs.run_packs(forecast, cfg.packs, keep)
    production = jobs.run_production(forecast, mappings, cfg.production, keep)
    finance = routing = routes = None
    skipped = {}
    if scenarios is None or not PRICE_COLUMNS <= set(facts.columns):
        skipped[reports.FINANCE_AGENT] = "no scenarios" if scenarios is None else "no prices"
    else:
        finance = jobs.run_finance(facts, packs.recommendations, scenarios, cfg.finance, keep)
    if edges is None:
        skipped[reports.DISPATCH_AGENT] = "no transport network"
    else:
        routing = jobs.run_routing(edges, cfg.routing, keep)
        routes = publish(routing.routes, "dispatch_optimization_path_df")

    tables = {
        "demand_intelligence_metrics_df": demand.metrics,
        "pack_size_optimization_recommendations_df": packs.recommendations,
        "production_planning_production_schedule_df": production.schedule,
        "production_planning_utilisation_summary_df": production.utilisation,
    }
    if finance:
        tables["financial_impact_financial_table_df"] = finance.bridge
    # Rows set aside by the quality checks; these tables may be empty.
    set_aside = {"data_quality_fact_quarantine_df": quarantined(latest)}
    if routing:
        set_aside["data_quality_rejected_edges_df"] = routing.rejected
    if repeated is not None:
        set_aside["data_quality_duplicate_mappings_df"] = repeated
    aside = [res.write_table(df, tables_dir, name, fmt) for name, df in set_aside.items()]
    written += [res.write_table(df, tables_dir, name, fmt) for name, df in tables.items()]

    metrics = reports.run_metrics(
        demand.summary,
        packs.counts,
        finance and finance.summary,
        production.summary,
        routing and routing.summary,
        cfg.finance.active_scenario,
    )
    trace = (
        reports.skip_notes(demand.eligibility)
        .unionByName(reports.skipped_stages(spark, skipped))
        .unionByName(reports.decision_log(demand.selection, packs.recommendations, routes, cfg.packs, cfg.routing))
    )
    written.append(res.write_table(metrics, tables_dir, "pipeline_metrics", fmt))
    written.append(res.write_table(trace, tables_dir, "orchestration_trace", fmt))
    res.write_manifest(spark, out_dir, written, data_mode, config_name, asdict(cfg), fmt, aside, folder)
    return RunOutput(out_dir, tables_dir, written, fmt)


def dataset_plan_run(
    spark: SparkSession,
    root: str,
    out_dir: str,
    scenarios: DataFrame | None = None,
    cfg: PlanConfig = PlanConfig(),
    fmt: str = "parquet",
) -> RunOutput:
    """Load the dataset folder ``root``, in the wide or the long layout, and plan everything it holds data for.

    A dataset with prices is planned under the given scenarios, or else under
    one scenario of default parameters.
    """
    data = read_dataset(spark, root)
    if scenarios is None and set(data.facts.columns) >= PRICE_COLUMNS:
        scenarios = spark.createDataFrame([(cfg.finance.active_scenario,)], "Scenario string")
    return supply_plan_run(spark, data.facts, data.mappings, data.edges, scenarios, out_dir, cfg, data.data_mode, fmt=fmt)


def sku_plan_from_output(spark: SparkSession, out: RunOutput) -> DataFrame:
    """The per-SKU plan read back from a written result set."""
    return sku_plan(
        out.read(spark, "demand_intelligence_metrics_df"),
        out.read(spark, "pack_size_optimization_recommendations_df"),
        out.read(spark, "production_planning_production_schedule_df"),
    )


def plan_rows_from_output(spark: SparkSession, out: RunOutput) -> DataFrame:
    """The per-SKU, per-scenario plan read back from a written result set."""
    bridge = out.read(spark, "financial_impact_financial_table_df")
    return bridge.join(sku_plan_from_output(spark, out), "SkuId").select(*PLAN_COLUMNS)
