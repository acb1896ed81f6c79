"""The planning stages composed from the operators.

Each ``run_*`` function takes DataFrames and returns a result object of lazy
DataFrames; nothing runs until a caller writes or collects a table, except
the route search, whose rounds are actions. ``materialize`` (identity by
default) is applied to results reused by several outputs; a full run passes
``DataFrame.checkpoint`` so reused tables are computed once and their lineage
is cut.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.config import (
    FOREST,
    FinanceConfig,
    ForecastConfig,
    PackConfig,
    ProductionConfig,
    RoutingConfig,
)
from supplyplan.operators import demand as dm
from supplyplan.operators import finance as fin
from supplyplan.operators import packs as pk
from supplyplan.operators import production as prod
from supplyplan.operators import routing as rt
from supplyplan.operators.forest import forest_forecasts
from supplyplan.operators.quality import duplicate_mapping_keys
from supplyplan.session import materialize as materialize_now

Materialize = Callable[[DataFrame], DataFrame]


def _same(df: DataFrame) -> DataFrame:
    return df


@dataclass
class DemandResult:
    eligibility: DataFrame
    positioned: DataFrame
    candidates: DataFrame
    errors: DataFrame
    selection: DataFrame
    refit: DataFrame
    forecast: DataFrame
    metrics: DataFrame
    summary: DataFrame
    skipped: DataFrame


def run_demand(facts: DataFrame, cfg: ForecastConfig = ForecastConfig(), materialize: Materialize = _same) -> DemandResult:
    """Backtest every eligible SKU, select its model on validation rows and forecast its test rows.

    With the random forest configured, the forest is fitted at the
    validation origin for every SKU but refitted at the test origin only for
    the SKUs it wins.

    The positioned history (one narrow row per fact row of an eligible SKU)
    feeds every later step. Whenever the stage materialises its results, it
    is materialised first, so the fact table is resolved and shuffled by SKU
    once, not once per result that is computed.
    """
    uses_forest = FOREST in cfg.models
    # Forest fits are costly and feed several outputs: with the forest, always keep.
    keep = materialize_now if uses_forest and materialize is _same else materialize
    positioned = keep(dm.positioned_history(facts, cfg))
    eligibility = dm.history_eligibility(facts, cfg)
    if uses_forest:
        rf_val = keep(forest_forecasts(positioned, cfg, dm.VALIDATION))
        errors = dm.model_errors(dm.candidate_forecasts(positioned, cfg, rf_val), dm.VALIDATION)
        selection = keep(dm.select_model(errors))
        winners = selection.where(F.col("SelectedModel") == FOREST)
        rf_test = keep(forest_forecasts(positioned, cfg, dm.TEST, skus=winners))
        candidates = dm.candidate_forecasts(positioned, cfg, rf_val.unionByName(rf_test))
    else:
        candidates = dm.candidate_forecasts(positioned, cfg)
        errors = dm.model_errors(candidates, dm.VALIDATION)
        selection = materialize(dm.select_model(errors))
    refit = materialize(dm.refit_forecast(candidates, selection))
    forecast = dm.forecast_bands(refit, cfg)
    metrics = materialize(dm.forecast_metrics(positioned, selection, refit))
    summary = dm.demand_summary(metrics, eligibility)
    skipped = eligibility.where(~F.col("Eligible"))
    return DemandResult(eligibility, positioned, candidates, errors, selection, refit, forecast, metrics, summary, skipped)


@dataclass
class PackResult:
    demand: DataFrame
    classes: DataFrame
    targets: DataFrame
    recommendations: DataFrame
    counts: DataFrame


def run_packs(forecast: DataFrame, cfg: PackConfig = PackConfig(), materialize: Materialize = _same) -> PackResult:
    demand = dm.mean_daily_forecast(forecast)
    classes = pk.velocity_classes(demand)
    targets = pk.coverage_targets(classes, cfg)
    recs = materialize(pk.pack_recommendations(targets, cfg))
    return PackResult(demand, classes, targets, recs, pk.velocity_counts(recs))


@dataclass
class FinanceResult:
    averages: DataFrame
    parameters: DataFrame
    inputs: DataFrame
    bridge: DataFrame
    summary: DataFrame


def run_finance(
    facts: DataFrame,
    packs: DataFrame,
    scenarios: DataFrame,
    cfg: FinanceConfig = FinanceConfig(),
    materialize: Materialize = _same,
) -> FinanceResult:
    averages = fin.sku_history_averages(facts)
    params = fin.scenario_parameters(scenarios)
    inputs = fin.scenario_inputs(averages, packs, params)
    bridge = materialize(fin.contribution_bridge(inputs, cfg))
    return FinanceResult(averages, params, inputs, bridge, fin.financial_summary(bridge))


@dataclass
class ProductionResult:
    assigned: DataFrame
    batches: DataFrame
    schedule: DataFrame
    utilisation: DataFrame
    summary: DataFrame
    duplicate_mappings: DataFrame


def run_production(
    forecast: DataFrame,
    mappings: DataFrame | None,
    cfg: ProductionConfig = ProductionConfig(),
    materialize: Materialize = _same,
) -> ProductionResult:
    """Schedule every forecast SKU; SKUs mapped more than once are set aside and planned under a null plant."""
    demand = dm.mean_daily_forecast(forecast)
    assigned = prod.assign_plants(demand, mappings)
    batches = prod.economic_batch_size(demand, cfg)
    schedule = materialize(prod.production_schedule(assigned, batches, cfg))
    utilisation = prod.plant_utilisation(schedule, cfg)
    dups = (
        mappings.join(duplicate_mapping_keys(mappings).select("SkuId"), "SkuId", "left_semi")
        if mappings is not None
        else None
    )
    return ProductionResult(assigned, batches, schedule, utilisation, prod.production_summary(utilisation), dups)


@dataclass
class RoutingResult:
    rejected: DataFrame
    clean: DataFrame
    endpoints: DataFrame
    destinations: DataFrame
    candidates: DataFrame
    scored: DataFrame
    routes: DataFrame
    summary: DataFrame


def run_routing(edges: DataFrame, cfg: RoutingConfig = RoutingConfig(), materialize: Materialize = _same) -> RoutingResult:
    """Choose one route per reachable plant and destination."""
    rejected = rt.rejected_edges(edges)
    clean = materialize(rt.clean_edges(edges, cfg))
    endpoints = rt.network_endpoints(clean, cfg)
    destinations = materialize(rt.route_destinations(clean, cfg))
    candidates = rt.candidate_routes(clean, rt.route_sources(endpoints), destinations, cfg)
    scored = rt.score_routes(candidates, cfg)
    routes = rt.select_routes(candidates, cfg)
    return RoutingResult(
        rejected, clean, endpoints, destinations, candidates, scored, routes, rt.routing_summary(endpoints, scored, routes)
    )
