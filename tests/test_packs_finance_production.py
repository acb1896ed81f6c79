import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyplan.config import PackConfig, ProductionConfig
from supplyplan.functions.quantiles import exact_quantiles
from supplyplan.operators import finance as fin
from supplyplan.operators import packs as pk
from supplyplan.operators import production as prod


def demand_df(spark, values):
    return spark.createDataFrame([(f"S{i:03d}", float(v)) for i, v in enumerate(values)], "SkuId string, Demand double")


def packs_for(spark, values, cfg=PackConfig()):
    classes = pk.velocity_classes(demand_df(spark, values))
    return {r.SkuId: r for r in pk.pack_recommendations(pk.coverage_targets(classes, cfg), cfg).collect()}


def test_moq_floor_and_case_multiple(spark):
    cfg = PackConfig(medium_days=20)
    rows = packs_for(spark, [2, 100], cfg)
    small, large = rows["S000"], rows["S001"]
    assert small.VelocityClass == large.VelocityClass == "medium_mover"
    assert (small.RecommendedPackQty, small.CasesNeeded) == (100, 8)
    assert (large.RecommendedPackQty, large.CasesNeeded) == (2004, 167)


def test_half_cases_round_to_even(spark):
    # 26.6 units a day for 30 days is 798 units: 66.5 cases round to 66.
    demand = spark.createDataFrame([("A", 26.6, "medium_mover")], "SkuId string, Demand double, VelocityClass string")
    row = pk.pack_recommendations(pk.coverage_targets(demand)).first()
    assert row.CasesNeeded == 66 and row.RecommendedPackQty == 792


def test_tercile_classes_share_equal_demands(spark):
    rows = packs_for(spark, [1, 1, 1, 5, 5, 9, 9, 9, 9])
    by_value = {}
    for r in rows.values():
        by_value.setdefault(r.MeanDailyDemand, set()).add(r.VelocityClass)
    assert all(len(v) == 1 for v in by_value.values())
    counts = pk.velocity_counts(pk.pack_recommendations(pk.coverage_targets(pk.velocity_classes(
        demand_df(spark, [1, 1, 1, 5, 5, 9, 9, 9, 9]))))).first()
    assert counts.fast_movers + counts.medium_movers + counts.slow_movers == 9


def test_coinciding_cuts_are_allowed(spark):
    rows = packs_for(spark, [4, 4, 4, 4])
    assert {r.VelocityClass for r in rows.values()} == {"slow_mover"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r.prob: r.value for r in exact_quantiles(df, "x", [1 / 3, 2 / 3, 0.5], accuracy=8).collect()}
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(np.array(values, dtype=float), p)))


def finance_inputs(spark, scenario):
    averages = spark.createDataFrame(
        [("A", 100.0, 60.0, 10.0, 100.0)],
        "SkuId string, Baseline_Unit_Price double, Avg_Unit_Cost double, Avg_Daily_Sales double, Avg_OnHand double",
    )
    packs = spark.createDataFrame([("A", 200)], "SkuId string, RecommendedPackQty long")
    return fin.scenario_inputs(averages, packs, fin.scenario_parameters(scenario))


def scenario(spark, **parameters):
    return spark.createDataFrame([{"Scenario": "trial", **parameters}])


def test_neutral_scenario_changes_nothing(spark):
    scen = scenario(spark)
    bridge = fin.contribution_bridge(finance_inputs(spark, scen)).first()
    assert bridge.Baseline_Revenue == pytest.approx(365000.0)
    assert bridge.Baseline_Operating_Contribution == pytest.approx(188600.0)
    for effect in ("Revenue_Effect", "COGS_Effect", "Carrying_Cost_Effect", "Pack_Conversion_Effect", "Overhead_Effect"):
        assert bridge[effect] == pytest.approx(0.0)
    assert bridge.Operating_Contribution_Change_Pct == 0.0


def test_uplift_formulas_and_reconciliation(spark):
    scen = scenario(spark, demand_uplift_pct=0.10, pack_revenue_impact_pct=0.05, pack_consolidation_benefit_multiplier=0.95)
    row = fin.contribution_table(finance_inputs(spark, scen)).first()
    assert row.Scenario_Units == pytest.approx(4015.0)
    assert row.Scenario_Revenue == pytest.approx(421575.0)
    assert row.Scenario_COGS == pytest.approx(137313.0)
    assert row.Total_Contribution_Change == pytest.approx(
        row.Scenario_Operating_Contribution - row.Baseline_Operating_Contribution
    )
    assert row.Total_Contribution_Change == pytest.approx(43873.0)


def test_adopted_packs_set_the_carrying_cost(spark):
    scen = scenario(spark, carrying_cost_rate=0.15, adopt_pack_recommendations=True)
    row = fin.contribution_table(finance_inputs(spark, scen)).first()
    assert row.Scenario_Carrying_Cost == pytest.approx(200 / 2 * 60.0 * 0.15)


def test_null_parameters_take_defaults(spark):
    scen = spark.createDataFrame([("x", None, 0.5)], "Scenario string, cogs_ratio double, overhead_ratio double")
    row = fin.scenario_parameters(scen).first()
    assert row.cogs_ratio == 0.60 and row.overhead_ratio == 0.5 and row.adopt_pack_recommendations is False


def test_economic_batch_size(spark):
    demand = demand_df(spark, [10.0])
    row = prod.economic_batch_size(demand).first()
    assert row.EOQ == pytest.approx(2701.85, abs=0.01) and row.CapacityFeasible
    capped = prod.economic_batch_size(demand, ProductionConfig(daily_capacity=1000.0)).first()
    assert capped.EOQ == 1000.0 and not capped.CapacityFeasible
    sched = prod.production_schedule(prod.assign_plants(demand, None), prod.economic_batch_size(demand)).first()
    assert sched.PlantId == "UnknownPlant"
    assert sched.OptimalBatchSize_EOQ == 2702.0 and sched.TargetDailyProduction == 10.0


def test_unmapped_and_twice_mapped_skus_get_a_null_plant(spark):
    demand = demand_df(spark, [1.0, 2.0, 3.0, 4.0])
    mappings = spark.createDataFrame(
        [("S000", "P_1"), ("S001", "P_1"), ("S001", "P_2"), ("S002", None)], "SkuId string, PlantId string"
    )
    assigned = {r.SkuId: r.PlantId for r in prod.assign_plants(demand, mappings).collect()}
    assert assigned == {"S000": "P_1", "S001": None, "S002": None, "S003": None}
    reasons = {r.SkuId: r.Reason for r in prod.unmapped_skus(demand, mappings).collect()}
    assert reasons == {"S001": "multiple_rows", "S002": "null_plant", "S003": "no_mapping"}
    sched = prod.production_schedule(prod.assign_plants(demand, mappings), prod.economic_batch_size(demand))
    util = {r.PlantId: r for r in prod.plant_utilisation(sched).collect()}
    assert set(util) == {"P_1", None}
    assert util[None].TotalDailyLoad == pytest.approx((2.0 + 3.0 + 4.0) * 1.05)
    assert prod.production_summary(prod.plant_utilisation(sched)).first().plants_analysed == 2


def test_stock_cover_uses_the_latest_reading_and_flags_short_cover(spark):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    facts = spark.createDataFrame(
        [
            ("A", d, 500.0),
            ("A", d + dt.timedelta(days=3), 100.0),  # latest reading wins
            ("A", d + dt.timedelta(days=5), None),  # a day without a stock figure is skipped
            ("B", d, 900.0),
            ("C", d, 50.0),
        ],
        "SkuId string, Date date, OnHandQty double",
    )
    targets = spark.createDataFrame(
        [("A", "fast_mover", 20.0, 14), ("B", "slow_mover", 10.0, 90), ("C", "medium_mover", 0.0, 30), ("D", "slow_mover", 5.0, 90)],
        "SkuId string, VelocityClass string, Demand double, CoverageDays long",
    )
    got = {r.SkuId: (r.Stock_Date, r.OnHandQty, r.Cover_Days, r.Below_Target) for r in pk.stock_cover(facts, targets).collect()}
    assert got["A"] == (d + dt.timedelta(days=3), 100.0, 5.0, True)
    assert got["B"] == (d, 900.0, 90.0, False)  # exactly on target is not below it
    assert got["C"] == (d, 50.0, None, None)  # no demand: cover is undefined
    assert got["D"] == (None, None, None, None)  # no stock reading at all
