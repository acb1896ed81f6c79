"""Named planning queries over a folder of input tables.

Each function takes a session and the folder holding ``sku_daily``,
``sku_plants``, ``network_edges``, ``order_lines`` and ``scenarios`` as Parquet,
and returns one result table as a DataFrame, computed over the whole input.
Jobs that persist state or write result sets use a fresh folder below the
session's working folder (see :func:`supplyplan.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.config import FOUR_MODELS, ForecastConfig, PlanConfig
from supplyplan.operators import demand as dm
from supplyplan.operators import finance as fin
from supplyplan.operators import analogues, customers, dependencies, flows, hierarchy, levels, pricing
from supplyplan.operators import outlook as ahead
from supplyplan.operators import packs as pk
from supplyplan.operators import production as prod
from supplyplan.operators import quality as qc
from supplyplan.operators import routing as rt
from supplyplan.operators.forest import forest_forecasts
from supplyplan.plans import jobs, reports
from supplyplan.plans import run as plan_run
from supplyplan.session import materialize, work_dir
from supplyplan.sources import order_lines as ol
from supplyplan.sources import results as res
from supplyplan.sources.facts import FactStore, resolve_facts
from supplyplan.sources.tables import read_table

DEFAULT_DRILLDOWN_SKU = "SKU_00000000"


FORECAST_COLUMNS = ("SalesOrderQty",)
FINANCE_COLUMNS = ("SalesOrderQty", "Price", "UnitCost", "OnHandQty")


def _facts(spark: SparkSession, root: str, columns=FORECAST_COLUMNS) -> DataFrame:
    """Resolved facts carrying only ``columns`` besides the key, so scans read no more."""
    return resolve_facts(read_table(spark, root, "sku_daily"), columns)


def _keep(df: DataFrame) -> DataFrame:
    """Materialise a result reused by several written outputs, cutting its lineage."""
    return materialize(df)


def _forecast_result(spark: SparkSession, root: str, cfg: ForecastConfig = ForecastConfig()) -> jobs.DemandResult:
    return jobs.run_demand(_facts(spark, root), cfg)


def _forecast(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).forecast


def _packs(spark: SparkSession, root: str) -> jobs.PackResult:
    return jobs.run_packs(_forecast(spark, root))


def _finance(spark: SparkSession, root: str, materialize=jobs._same) -> jobs.FinanceResult:
    return jobs.run_finance(
        _facts(spark, root, FINANCE_COLUMNS),
        _packs(spark, root).recommendations,
        read_table(spark, root, "scenarios"),
        materialize=materialize,
    )


def _production(spark: SparkSession, root: str) -> jobs.ProductionResult:
    return jobs.run_production(_forecast(spark, root), read_table(spark, root, "sku_plants"))


def _clean_edges(spark: SparkSession, root: str) -> DataFrame:
    return rt.clean_edges(read_table(spark, root, "network_edges"))


def _endpoints(spark, root):
    clean = _keep(_clean_edges(spark, root))
    endpoints = rt.network_endpoints(clean)
    return clean, rt.route_sources(endpoints), rt.route_destinations(clean)


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    clean, sources, dests = _endpoints(spark, root)
    return rt.candidate_routes(clean, sources, dests)


def _write(spark: SparkSession, label: str, tables: dict[str, DataFrame]) -> str:
    out = work_dir(spark, label)
    for name, df in tables.items():
        res.write_table(df, out, name)
    return out


# Ingest and data quality


def fact_ingest_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge ``sku_daily`` into the fact table at ``table_dir`` and return it.

    Without a folder, a fresh table is made. Keys without a sales quantity are
    left out and written to ``quarantine`` beside the table.
    """
    store = FactStore(spark, table_dir or work_dir(spark, "fact-table"))
    store.merge(read_table(spark, root, "sku_daily"))
    res.write_table(store.quarantine(), store.path, "quarantine")
    return store.facts()


def daily_sales_from_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ol.daily_sales(read_table(spark, root, "order_lines"))


def duplicate_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return qc.duplicate_fact_keys(read_table(spark, root, "sku_daily"))


def duplicate_mapping_keys(spark: SparkSession, root: str) -> DataFrame:
    return qc.duplicate_mapping_keys(read_table(spark, root, "sku_plants"))


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return ol.duplicate_order_lines(read_table(spark, root, "order_lines"))


def unmapped_forecast_skus(spark: SparkSession, root: str) -> DataFrame:
    eligible = dm.history_eligibility(_facts(spark, root)).where("Eligible")
    return prod.unmapped_skus(eligible, read_table(spark, root, "sku_plants"))


# Demand forecasting


def history_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return dm.history_eligibility(_facts(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return dm.chronological_split(_facts(spark, root))


def _baseline(spark: SparkSession, root: str, model: str) -> DataFrame:
    wide = dm.baseline_forecasts(dm.positioned_history(_facts(spark, root)))
    return wide.select("SkuId", "Origin", "Date", "Step", F.col(model).alias("ForecastQty"))


def forecast_naive(spark: SparkSession, root: str) -> DataFrame:
    return _baseline(spark, root, "naive_last")


def forecast_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return _baseline(spark, root, "rolling_mean_7d")


def forecast_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    return _baseline(spark, root, "seasonal_naive_7d")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return dm.lag_features(dm.positioned_history(_facts(spark, root)))


def forecast_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest forecasts of every eligible SKU from both origins."""
    positioned = dm.positioned_history(_facts(spark, root), FOUR_MODELS)
    return forest_forecasts(positioned, FOUR_MODELS, dm.VALIDATION).unionByName(
        forest_forecasts(positioned, FOUR_MODELS, dm.TEST)
    )


def validation_errors(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).errors


def select_model(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).selection


def forecast_model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per baseline model: SKUs won, mean validation WAPE and SKUs within one WAPE point of the winner."""
    result = _forecast_result(spark, root)
    return dm.model_accuracy(result.errors, result.selection)


def refit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).refit


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    return _forecast(spark, root)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).metrics


def demand_summary(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_result(spark, root).summary


def model_win_counts(spark: SparkSession, root: str) -> DataFrame:
    return dm.model_win_counts(_forecast_result(spark, root).metrics)


def forecast_drilldown(spark: SparkSession, root: str, sku: str = DEFAULT_DRILLDOWN_SKU) -> DataFrame:
    return reports.forecast_drilldown(_forecast(spark, root), _facts(spark, root), sku)


def demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The three-baseline backtest; writes forecast, metrics, summary and skip notes, returns the forecast."""
    result = jobs.run_demand(_facts(spark, root), ForecastConfig(), _keep)
    out = _write(
        spark,
        "demand-forecast",
        {
            "forecast_df": result.forecast,
            "metrics_df": result.metrics,
            "summary_df": result.summary,
            "skipped_df": reports.skip_notes(result.eligibility),
        },
    )
    return res.read_result(spark, out, "forecast_df")


def demand_forecast_four_models(spark: SparkSession, root: str) -> DataFrame:
    """The default forecast job with the per-SKU random forest among the candidates."""
    return jobs.run_demand(_facts(spark, root), FOUR_MODELS).forecast


def order_line_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The backtest forecast with daily sales built from raw order lines."""
    daily = ol.daily_sales(read_table(spark, root, "order_lines"))
    return jobs.run_demand(daily).forecast


# Pack sizing


def mean_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    return dm.mean_daily_forecast(_forecast(spark, root))


def velocity_classes(spark: SparkSession, root: str) -> DataFrame:
    return _packs(spark, root).classes


def coverage_targets(spark: SparkSession, root: str) -> DataFrame:
    return _packs(spark, root).targets.select("SkuId", "VelocityClass", "CoverageDays", "RawTarget")


def pack_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _packs(spark, root).recommendations


def velocity_counts(spark: SparkSession, root: str) -> DataFrame:
    return _packs(spark, root).counts


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of cover of each forecast SKU's latest stock at its mean daily forecast, against its class target."""
    return pk.stock_cover(_facts(spark, root, FINANCE_COLUMNS), _packs(spark, root).targets)


def pack_sizing_job(spark: SparkSession, root: str) -> DataFrame:
    result = jobs.run_packs(_forecast(spark, root), materialize=_keep)
    out = _write(spark, "pack-sizing", {"recommendations_df": result.recommendations, "velocity_counts_df": result.counts})
    return res.read_result(spark, out, "recommendations_df")


# Financial scenarios


def sku_history_averages(spark: SparkSession, root: str) -> DataFrame:
    return fin.sku_history_averages(_facts(spark, root, FINANCE_COLUMNS))


def scenario_parameters(spark: SparkSession, root: str) -> DataFrame:
    return fin.scenario_parameters(read_table(spark, root, "scenarios"))


def scenario_inputs(spark: SparkSession, root: str) -> DataFrame:
    return _finance(spark, root).inputs


def baseline_contribution(spark: SparkSession, root: str) -> DataFrame:
    return fin.baseline_contribution(_finance(spark, root).inputs)


def scenario_contribution(spark: SparkSession, root: str) -> DataFrame:
    return fin.scenario_contribution(_finance(spark, root).inputs)


def contribution_bridge(spark: SparkSession, root: str) -> DataFrame:
    return _finance(spark, root).bridge


def financial_summary(spark: SparkSession, root: str) -> DataFrame:
    return _finance(spark, root).summary


def top_contribution_skus(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_contribution_skus(_finance(spark, root).bridge)


def financial_scenario_job(spark: SparkSession, root: str) -> DataFrame:
    result = _finance(spark, root, _keep)
    out = _write(spark, "financial-scenarios", {"financial_table_df": result.bridge, "summary_df": result.summary})
    return res.read_result(spark, out, "financial_table_df").select(
        "SkuId",
        "Scenario",
        "Baseline_Revenue",
        "Scenario_Revenue",
        "Baseline_Operating_Contribution",
        "Scenario_Operating_Contribution",
        "Total_Contribution_Change",
        "Operating_Contribution_Change_Pct",
    )


# Production planning


def assign_plants(spark: SparkSession, root: str) -> DataFrame:
    return _production(spark, root).assigned


def economic_batch_size(spark: SparkSession, root: str) -> DataFrame:
    return _production(spark, root).batches


def production_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _production(spark, root).schedule


def plant_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return _production(spark, root).utilisation


def production_summary(spark: SparkSession, root: str) -> DataFrame:
    return _production(spark, root).summary


def production_planning_job(spark: SparkSession, root: str) -> DataFrame:
    result = jobs.run_production(_forecast(spark, root), read_table(spark, root, "sku_plants"), materialize=_keep)
    out = _write(
        spark,
        "production-planning",
        {
            "production_schedule_df": result.schedule,
            "utilisation_summary_df": result.utilisation,
            "summary_df": result.summary,
            "duplicate_mappings_df": result.duplicate_mappings,
        },
    )
    return res.read_result(spark, out, "production_schedule_df")


# Routing


def clean_edges(spark: SparkSession, root: str) -> DataFrame:
    """Usable edges; those that lack an end are written to ``rejected_edges_df`` beside them."""
    raw = read_table(spark, root, "network_edges")
    out = _write(spark, "network", {"edges_df": rt.clean_edges(raw), "rejected_edges_df": rt.rejected_edges(raw)})
    return res.read_result(spark, out, "edges_df")


def network_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return rt.network_endpoints(_clean_edges(spark, root))


def reachable_pairs(spark: SparkSession, root: str) -> DataFrame:
    clean, sources, dests = _endpoints(spark, root)
    return rt.reachable_pairs(clean, sources, dests)


def candidate_routes(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root)


def score_routes(spark: SparkSession, root: str) -> DataFrame:
    return rt.score_routes(_candidates(spark, root))


def select_routes(spark: SparkSession, root: str) -> DataFrame:
    return rt.select_routes(_candidates(spark, root))


def route_bottleneck_edges(spark: SparkSession, root: str) -> DataFrame:
    """Per edge: how many chosen routes have their capacity set by it, the capacity report after routing."""
    result = jobs.run_routing(read_table(spark, root, "network_edges"), materialize=_keep)
    return rt.bottleneck_edges(result.routes, result.clean)


def network_demand_load(spark: SparkSession, root: str) -> DataFrame:
    """Load of customer orders on each link; lines that cannot travel are written to ``unshipped_lines_df``."""
    result = jobs.run_routing(read_table(spark, root, "network_edges"), materialize=_keep)
    routes = _keep(result.routes)
    shipped = rt.shipped_lines(read_table(spark, root, "order_lines"), read_table(spark, root, "sku_plants"), routes)
    # As a compact file, since both results read these lines, which are the largest table by far.
    shipped = res.read_result(spark, _write(spark, "network-lines", {"shipped_lines_df": shipped}), "shipped_lines_df")
    load = rt.network_demand_load(shipped, routes, result.clean)
    out = _write(spark, "network-load", {"load_df": load, "unshipped_lines_df": shipped.where(F.col("Reason").isNotNull())})
    return res.read_result(spark, out, "load_df")


def routing_summary(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_routing(read_table(spark, root, "network_edges")).summary


def routing_job(spark: SparkSession, root: str) -> DataFrame:
    result = jobs.run_routing(read_table(spark, root, "network_edges"), materialize=_keep)
    out = _write(
        spark,
        "routing",
        {"path_df": result.routes, "summary_df": result.summary, "rejected_edges_df": result.rejected},
    )
    return res.read_result(spark, out, "path_df")


# Whole run and reports


def _run(spark: SparkSession, root: str) -> plan_run.RunOutput:
    return plan_run.supply_plan_run(
        spark,
        read_table(spark, root, "sku_daily"),
        read_table(spark, root, "sku_plants"),
        read_table(spark, root, "network_edges"),
        read_table(spark, root, "scenarios"),
        work_dir(spark, "supply-plan"),
        PlanConfig(),
    )


def supply_plan_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole plan, write the result set, and return one plan row per SKU and scenario."""
    return plan_run.plan_rows_from_output(spark, _run(spark, root))


def results_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole plan, then audit the result set it wrote."""
    return res.audit_results(spark, _run(spark, root).out_dir)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).read(spark, "pipeline_metrics")


def decision_log(spark: SparkSession, root: str) -> DataFrame:
    demand = _forecast_result(spark, root)
    packs = jobs.run_packs(demand.forecast).recommendations
    routes = rt.select_routes(_candidates(spark, root))
    return reports.decision_log(demand.selection, packs, routes)


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_overview(run_metrics(spark, root))


# Looking ahead and comparing plans


def demand_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Demand of the 30 days after each SKU's history."""
    facts = _facts(spark, root)
    return ahead.demand_outlook(facts, jobs.run_demand(facts).selection)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Pack orders that keep each SKU in stock over its outlook."""
    facts = _facts(spark, root, ("SalesOrderQty", "OnHandQty"))
    demand = jobs.run_demand(facts, materialize=_keep)
    packs = jobs.run_packs(demand.forecast).recommendations
    return ahead.replenishment_plan(facts, ahead.demand_outlook(facts, demand.selection), packs)


def rolling_origin_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Model errors over the whole history instead of one validation window."""
    return ahead.rolling_backtest(_facts(spark, root))


def plant_group_load(spark: SparkSession, root: str) -> DataFrame:
    """What fills each plant, by product group."""
    return prod.plant_group_load(dm.mean_daily_forecast(_forecast(spark, root)), read_table(spark, root, "sku_plants"))


def sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Days on which facts and order lines disagree."""
    return qc.sales_reconciliation(_facts(spark, root), daily_sales_from_order_lines(spark, root))


def plan_changes(spark: SparkSession, root: str, since: str = "2025-10-01 00:00:00") -> DataFrame:
    """What rows loaded at or after ``since`` changed in the plan."""
    raw = read_table(spark, root, "sku_daily")

    def plan(rows: DataFrame) -> DataFrame:
        demand = jobs.run_demand(resolve_facts(rows, FORECAST_COLUMNS), materialize=_keep)
        packs = jobs.run_packs(demand.forecast).recommendations
        return packs.join(demand.selection, "SkuId").select(
            "SkuId", F.col("SelectedModel").alias("Model"), F.col("VelocityClass").alias("Class"), F.col("RecommendedPackQty").alias("Pack")
        )

    return reports.plan_changes(plan(raw.where(F.col("LoadedAt") < F.lit(since).cast("timestamp_ntz"))), plan(raw))


# Prices, promotions and risks


def order_line_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount of every order line against the list price known for its day."""
    return pricing.order_line_discounts(read_table(spark, root, "order_lines"), _facts(spark, root, ("Price", "Promotional_Flag")))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each promotion campaign did to orders, against the time before it."""
    return pricing.promotion_effect(_facts(spark, root, ("Promotional_Flag",)), read_table(spark, root, "order_lines"))


def network_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Links and nodes whose loss alone cuts a plant off from customers."""
    return dependencies.network_dependencies(*_endpoints(spark, root))


def _links(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("source").alias("node"), F.col("target").alias("next"), "cost", "capacity")


def capacity_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliver each day's orders at least cost within the links' capacities.

    Writes the demand that doesn't fit to ``undelivered_df`` and the lines that
    can't travel at all, with the reason, to ``unshipped_lines_df``.
    """
    clean, sources, dests = _endpoints(spark, root)
    routes = _keep(flows.short_routes(_links(clean), sources, dests, ["cost"]))
    pairs = routes.select("Source", "Destination").distinct()
    lines = _keep(rt.shipped_lines(read_table(spark, root, "order_lines"), read_table(spark, root, "sku_plants"), pairs))
    pair = [F.col("PlantId").alias("Source"), F.col("CustomerId").alias("Destination")]
    demand = _keep(lines.where("Reason is null").groupBy("OrderDate", *pair).agg(F.sum("Qty").alias("Demand")))
    delivered = _keep(flows.capacity_routing(demand, routes, clean))
    day = ["OrderDate", "Source", "Destination"]
    left = F.col("Demand") - F.coalesce("Units", F.lit(0.0))
    undelivered = demand.join(delivered.groupBy(*day).agg(F.sum("Units").alias("Units")), day, "left").select(*day, "Demand", left.alias("Undelivered"))
    tables = {
        "deliveries_df": delivered,
        "undelivered_df": undelivered.where(F.col("Undelivered") > F.col("Demand") * 1e-9),
        "unshipped_lines_df": lines.where(F.col("Reason").isNotNull()),
    }
    return res.read_result(spark, _write(spark, "capacity-routing", tables), "deliveries_df")


def timed_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest route of every pair that arrives within the promised time, written as ``timed_path_df``."""
    clean, sources, dests = _endpoints(spark, root)
    times = read_table(spark, root, "link_times").where(F.col("TransitHours").isNotNull())
    times = times.groupBy(F.col("source").alias("node"), F.col("target").alias("next")).agg(F.max_by("TransitHours", "LinkTimeId").alias("hours"))
    links = _keep(_links(clean).join(times, ["node", "next"]))
    routes = flows.cheapest_timed_routes(links, _keep(rt.reachable_pairs(clean, sources, dests)))
    return res.read_result(spark, _write(spark, "timed-routing", {"timed_path_df": routes}), "timed_path_df")


# Demand in depth, and customers


def demand_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady demand in each SKU's history."""
    return levels.demand_level_shifts(_facts(spark, root))


def coherent_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts per SKU, plant, product group and in total that add up; their WAPE per level is written to ``accuracy_df``."""
    daily = _keep(hierarchy.every_day(daily_sales_from_order_lines(spark, root).select("SkuId", "Date", "SalesOrderQty")))
    members = _keep(hierarchy.memberships(daily.select("SkuId").distinct(), read_table(spark, root, "sku_plants")))
    actual = _keep(hierarchy.hierarchy_totals(daily, members, "SalesOrderQty"))
    forecast = jobs.run_demand(actual.select(F.col("key").alias("SkuId"), "Date", "SalesOrderQty")).forecast
    base = _keep(forecast.select(F.col("SkuId").alias("key"), "Date", F.col("ForecastQty").alias("BaseQty")))
    result = hierarchy.compare_levels(actual, base, hierarchy.coherent_forecast(base, members))
    out = _write(spark, "coherent-forecast", {"forecast_df": result.forecast, "accuracy_df": result.accuracy})
    return res.read_result(spark, out, "forecast_df")


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers each SKU has, wins and loses per quarter, from daily summaries written to ``daily_customers_df``."""
    out = _write(spark, "customers", {"daily_customers_df": customers.daily_customer_sketches(read_table(spark, root, "order_lines"))})
    return customers.customer_retention(res.read_result(spark, out, "daily_customers_df"))


def new_sku_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of SKUs with a short history; the SKUs it rests on are written to ``similar_skus_df``."""
    facts = _keep(_facts(spark, root))
    similar = _keep(analogues.similar_skus(facts))
    tables = {"similar_skus_df": similar.drop("ahead"), "forecast_df": analogues.new_sku_forecast(facts, similar)}
    return res.read_result(spark, _write(spark, "new-skus", tables), "forecast_df")


def production_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """Dated production batches within the capacity of planned shifts; SKUs without a plant go to ``unplanned_skus_df``."""
    facts = _keep(_facts(spark, root, ("SalesOrderQty", "OnHandQty")))
    mappings, shifts = read_table(spark, root, "sku_plants"), read_table(spark, root, "plant_shifts")
    schedule = _keep(jobs.run_production(jobs.run_demand(facts).forecast, mappings).schedule)
    first, last = shifts.agg(F.min("Date"), F.max("Date")).first()
    days = (last - first).days + 1 if first else 0
    batches = prod.due_batches(schedule, ahead.opening_stock(facts), F.lit(first).cast("date"), F.lit(days))
    tables = {
        "calendar_df": prod.production_calendar(_keep(batches), shifts),
        "unplanned_skus_df": prod.unmapped_skus(schedule, mappings),
    }
    return res.read_result(spark, _write(spark, "production-calendar", tables), "calendar_df")
