"""Reference SQL (DuckDB dialect) stating what each planning query returns.

Each entry is a complete query over the input tables registered as views
under their own names (``sku_daily``, ``sku_plants``, ``network_edges``,
``order_lines``, ``scenarios``) with the default parameters. The texts are
built from shared common-table-expression fragments, one per planning step,
so that a later step's SQL restates every step before it. They are a second,
independent statement of the semantics used to test the Spark jobs; the
route search is written as a recursive enumeration of every loop-free path,
which suits small networks only.
"""

from __future__ import annotations

# Half-to-even rounding of an expression to 6 decimals.
_R6 = "(round_even(({x}) * 1000000.0, 0) / 1000000.0)"


def _r(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


FACTS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Date, SkuId ORDER BY LoadedAt DESC) AS rn FROM sku_daily
  ) WHERE rn = 1
),
facts AS (SELECT * FROM latest WHERE SalesOrderQty IS NOT NULL)"""

ELIGIBILITY_CTE = """
eligibility AS (
  SELECT SkuId, count(*) AS Rows, CAST(150 AS BIGINT) AS Required, count(*) >= 150 AS Eligible
  FROM facts GROUP BY SkuId
)"""

POSITIONS_CTE = """
pos AS (
  SELECT SkuId, Date, y, n AS Rows, fe AS FromEnd,
    CASE WHEN fe <= 30 THEN 'test' WHEN fe <= 60 THEN 'validation' ELSE 'train' END AS Split,
    CAST(CASE WHEN fe <= 30 THEN 30 - fe WHEN fe <= 60 THEN 60 - fe ELSE n - fe END AS BIGINT) AS Step
  FROM (
    SELECT SkuId, Date, CAST(SalesOrderQty AS DOUBLE) AS y,
      count(*) OVER (PARTITION BY SkuId) AS n,
      row_number() OVER (PARTITION BY SkuId ORDER BY Date DESC) AS fe
    FROM facts
  ) WHERE n >= 150
)"""

BASELINES_CTE = """
tails AS (
  SELECT p.SkuId, o.Origin,
    max(CASE WHEN p.FromEnd = o.off + 1 THEN p.y END) AS last_y,
    avg(CASE WHEN p.FromEnd > o.off AND p.FromEnd <= o.off + 7 THEN p.y END) AS mean_y,
    count(CASE WHEN p.FromEnd > o.off AND p.FromEnd <= o.off + 7 THEN 1 END) AS n7,
    list(p.y ORDER BY p.Date) FILTER (WHERE p.FromEnd > o.off AND p.FromEnd <= o.off + 7) AS tail
  FROM pos p CROSS JOIN (VALUES ('validation', 60), ('test', 30)) AS o(Origin, off)
  GROUP BY p.SkuId, o.Origin
),
base AS (
  SELECT p.SkuId, p.Split AS Origin, p.Date, p.Step, p.y AS Actual,
    coalesce(t.last_y, 0.0) AS naive_last,
    coalesce(t.mean_y, 0.0) AS rolling_mean_7d,
    CASE WHEN t.n7 >= 7 THEN t.tail[CAST(p.Step % 7 AS INTEGER) + 1] ELSE coalesce(t.last_y, 0.0) END
      AS seasonal_naive_7d
  FROM pos p LEFT JOIN tails t ON p.SkuId = t.SkuId AND p.Split = t.Origin
  WHERE p.Split <> 'train'
),
cands AS (
  SELECT SkuId, Origin, Date, Step, Actual, 'naive_last' AS Model, naive_last AS ForecastQty FROM base
  UNION ALL
  SELECT SkuId, Origin, Date, Step, Actual, 'rolling_mean_7d', rolling_mean_7d FROM base
  UNION ALL
  SELECT SkuId, Origin, Date, Step, Actual, 'seasonal_naive_7d', seasonal_naive_7d FROM base
)"""


def _errors(prefix: str = "") -> str:
    a, f = "Actual", "ForecastQty"
    d = f"((abs({a}) + abs({f})) / 2.0)"
    return f"""
    CASE WHEN sum({a}) = 0 THEN 0.0 ELSE sum(abs({a} - {f})) / sum({a}) * 100.0 END AS {prefix}WAPE,
    avg(abs({a} - {f})) AS {prefix}MAE,
    sqrt(avg(({a} - {f}) * ({a} - {f}))) AS {prefix}RMSE,
    avg(CASE WHEN {d} > 0 THEN abs({a} - {f}) / {d} ELSE 0.0 END) * 100.0 AS {prefix}sMAPE"""


SELECTION_CTE = f"""
errs AS (
  SELECT SkuId, Model, {_errors()}
  FROM cands WHERE Origin = 'validation' GROUP BY SkuId, Model
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY SkuId ORDER BY {_R6.format(x="WAPE")},
    CASE Model WHEN 'naive_last' THEN 0 WHEN 'rolling_mean_7d' THEN 1 WHEN 'seasonal_naive_7d' THEN 2 ELSE 3 END
  ) AS r FROM errs
),
sel AS (
  SELECT SkuId,
    max(CASE WHEN r = 1 THEN Model END) AS SelectedModel,
    max(CASE WHEN r = 1 THEN WAPE END) AS Validation_WAPE,
    max(CASE WHEN r = 2 THEN Model END) AS RunnerUp,
    max(CASE WHEN r = 2 THEN WAPE END) AS RunnerUp_WAPE
  FROM ranked GROUP BY SkuId
),
refit AS (
  SELECT c.SkuId, c.Date, c.Model AS SelectedModel, c.ForecastQty, c.Actual
  FROM cands c JOIN sel s ON c.SkuId = s.SkuId AND c.Model = s.SelectedModel
  WHERE c.Origin = 'test'
),
forecast AS (
  SELECT Date, SkuId, ForecastQty, SelectedModel,
    greatest(0.0, ForecastQty * CAST(0.8 AS DOUBLE)) AS CI_Lower,
    ForecastQty * CAST(1.2 AS DOUBLE) AS CI_Upper
  FROM refit
)"""

METRICS_CTE = f"""
test_errs AS (
  SELECT SkuId, {_errors("Test_")}, count(*) AS Test_Observation_Count FROM refit GROUP BY SkuId
),
ranges AS (
  SELECT SkuId,
    min(Date) FILTER (WHERE Split = 'train') AS Train_Start, max(Date) FILTER (WHERE Split = 'train') AS Train_End,
    min(Date) FILTER (WHERE Split = 'validation') AS Val_Start, max(Date) FILTER (WHERE Split = 'validation') AS Val_End,
    min(Date) FILTER (WHERE Split = 'test') AS Test_Start, max(Date) FILTER (WHERE Split = 'test') AS Test_End
  FROM pos GROUP BY SkuId
),
metrics AS (
  SELECT s.SkuId, s.SelectedModel, s.Validation_WAPE, t.Test_WAPE, t.Test_MAE, t.Test_RMSE, t.Test_sMAPE,
    r.Train_Start, r.Train_End, r.Val_Start, r.Val_End, r.Test_Start, r.Test_End, t.Test_Observation_Count
  FROM sel s JOIN test_errs t USING (SkuId) JOIN ranges r USING (SkuId)
),
demand_summary AS (
  SELECT
    CASE WHEN m.n > 0 THEN {_r("m.wape", 2)} END AS Global_Test_WAPE,
    CASE WHEN m.n > 0 THEN {_r("m.mae", 2)} END AS Global_Test_MAE,
    CASE WHEN m.n > 0 THEN m.n END AS SKUs_Forecasted,
    e.excluded AS Excluded_SKUs,
    CASE WHEN m.n > 0 THEN {_r("m.rf * 100.0 / m.n", 1)} END AS RF_Win_Rate
  FROM (SELECT avg(Test_WAPE) AS wape, avg(Test_MAE) AS mae, count(*) AS n,
               count(*) FILTER (WHERE SelectedModel = 'random_forest') AS rf FROM metrics) m
  CROSS JOIN (SELECT count(*) FILTER (WHERE NOT Eligible) AS excluded FROM eligibility) e
)"""

PACKS_CTE = f"""
demand AS (SELECT SkuId, avg(ForecastQty) AS Demand FROM forecast GROUP BY SkuId),
demand_x AS (SELECT SkuId, Demand, {_R6.format(x="Demand")} AS x FROM demand),
cuts AS (
  SELECT quantile_cont(x, 1.0 / 3.0) AS q1, quantile_cont(x, 2.0 / 3.0) AS q2, count(*) AS n FROM demand_x
),
classes AS (
  SELECT d.SkuId, d.Demand,
    CASE WHEN c.n <= 2 THEN 'medium_mover' WHEN d.x <= c.q1 THEN 'slow_mover'
         WHEN d.x <= c.q2 THEN 'medium_mover' ELSE 'fast_mover' END AS VelocityClass
  FROM demand_x d CROSS JOIN cuts c
),
targets AS (
  SELECT SkuId, VelocityClass, Demand,
    CAST(CASE VelocityClass WHEN 'fast_mover' THEN 14 WHEN 'medium_mover' THEN 30 WHEN 'slow_mover' THEN 90 ELSE 30 END
      AS BIGINT) AS CoverageDays
  FROM classes
),
packs_raw AS (
  SELECT *, Demand * CoverageDays AS RawTarget,
    CAST(greatest(100.0, greatest(1.0, round_even({_R6.format(x="Demand * CoverageDays / 12.0")}, 0)) * 12.0)
      AS BIGINT) AS RecommendedPackQty
  FROM targets
),
packs AS (
  SELECT SkuId, VelocityClass, {_r("Demand", 2)} AS MeanDailyDemand, CoverageDays, {_r("RawTarget", 2)} AS RawTarget,
    RecommendedPackQty, CAST(floor(RecommendedPackQty / 12.0) AS BIGINT) AS CasesNeeded
  FROM packs_raw
)"""

FINANCE_CTE = """
averages AS (
  SELECT SkuId, avg(Price) AS Baseline_Unit_Price, avg(UnitCost) AS Avg_Unit_Cost,
    avg(SalesOrderQty) AS Avg_Daily_Sales, avg(OnHandQty) AS Avg_OnHand
  FROM facts GROUP BY SkuId
),
params AS (
  SELECT Scenario,
    coalesce(cogs_ratio, 0.60::DOUBLE) AS cogs_ratio,
    coalesce(overhead_ratio, 0.12::DOUBLE) AS overhead_ratio,
    coalesce(carrying_cost_rate, 0.20::DOUBLE) AS carrying_cost_rate,
    coalesce(demand_uplift_pct, 0.0::DOUBLE) AS demand_uplift_pct,
    coalesce(stockout_recovery_uplift_pct, 0.0::DOUBLE) AS stockout_recovery_uplift_pct,
    coalesce(pack_revenue_impact_pct, 0.0::DOUBLE) AS pack_revenue_impact_pct,
    coalesce(pack_consolidation_benefit_multiplier, 1.0::DOUBLE) AS pack_consolidation_benefit_multiplier,
    coalesce(adopt_pack_recommendations, false) AS adopt_pack_recommendations
  FROM scenarios
),
inputs AS (
  SELECT a.SkuId, s.Scenario, a.Baseline_Unit_Price, a.Avg_Unit_Cost, a.Avg_Daily_Sales, a.Avg_OnHand,
    CAST(p.RecommendedPackQty AS DOUBLE) AS RecommendedPackQty,
    s.cogs_ratio, s.overhead_ratio, s.carrying_cost_rate, s.demand_uplift_pct, s.stockout_recovery_uplift_pct,
    s.pack_revenue_impact_pct, s.pack_consolidation_benefit_multiplier, s.adopt_pack_recommendations
  FROM averages a JOIN packs p USING (SkuId) CROSS JOIN params s
),
fin1 AS (
  SELECT *, Avg_Daily_Sales * 365.0 AS Baseline_Units FROM inputs
),
fin2 AS (
  SELECT *,
    Baseline_Units * Baseline_Unit_Price AS Baseline_Revenue,
    Baseline_Units * Avg_Unit_Cost * cogs_ratio AS Baseline_COGS,
    Avg_OnHand * Avg_Unit_Cost * carrying_cost_rate AS Baseline_Carrying_Cost,
    Baseline_Units * (1.0 + demand_uplift_pct) * (1.0 + stockout_recovery_uplift_pct) AS Scenario_Units
  FROM fin1
),
fin3 AS (
  SELECT *,
    Baseline_Revenue * overhead_ratio AS Baseline_Overhead,
    Scenario_Units * Baseline_Unit_Price * (1.0 + pack_revenue_impact_pct) AS Scenario_Revenue,
    Scenario_Units * Avg_Unit_Cost * cogs_ratio AS Volume_COGS,
    CASE WHEN adopt_pack_recommendations THEN (RecommendedPackQty / 2.0) * Avg_Unit_Cost * carrying_cost_rate
         ELSE Baseline_Carrying_Cost END AS Scenario_Carrying_Cost
  FROM fin2
),
fin4 AS (
  SELECT *,
    Baseline_Revenue - Baseline_COGS - Baseline_Overhead - Baseline_Carrying_Cost AS Baseline_Operating_Contribution,
    Volume_COGS * pack_consolidation_benefit_multiplier AS Scenario_COGS,
    Scenario_Revenue * overhead_ratio AS Scenario_Operating_Overhead
  FROM fin3
),
fin5 AS (
  SELECT *,
    Scenario_Revenue - Baseline_Revenue AS Revenue_Effect,
    Baseline_COGS - Volume_COGS AS COGS_Effect,
    Baseline_Carrying_Cost - Scenario_Carrying_Cost AS Carrying_Cost_Effect,
    Volume_COGS - Scenario_COGS AS Pack_Conversion_Effect,
    Baseline_Overhead - Scenario_Operating_Overhead AS Overhead_Effect,
    Scenario_Revenue - Scenario_COGS - Scenario_Operating_Overhead - Scenario_Carrying_Cost
      AS Scenario_Operating_Contribution
  FROM fin4
),
bridge AS (
  SELECT SkuId, Scenario, Baseline_Units, Baseline_Unit_Price, Baseline_Revenue,
    demand_uplift_pct AS Demand_Uplift_Pct, stockout_recovery_uplift_pct AS Stockout_Recovery_Uplift_Pct,
    pack_revenue_impact_pct AS Pack_Revenue_Impact_Pct, Scenario_Units, Scenario_Revenue, Scenario_COGS,
    Scenario_Carrying_Cost, Scenario_Operating_Overhead, Baseline_Operating_Contribution,
    Revenue_Effect, COGS_Effect, Carrying_Cost_Effect, Pack_Conversion_Effect, Overhead_Effect,
    Scenario_Operating_Contribution,
    Revenue_Effect + COGS_Effect + Carrying_Cost_Effect + Pack_Conversion_Effect + Overhead_Effect
      AS Total_Contribution_Change,
    CASE WHEN Baseline_Operating_Contribution = 0 THEN 0.0
         ELSE (Revenue_Effect + COGS_Effect + Carrying_Cost_Effect + Pack_Conversion_Effect + Overhead_Effect)
              / abs(Baseline_Operating_Contribution) * 100.0 END AS Operating_Contribution_Change_Pct
  FROM fin5
),
fin_summary AS (
  SELECT Scenario,
    """ + _r("CASE WHEN r0 > 0 THEN (r1 - r0) / r0 * 100.0 ELSE 0.0 END", 2) + """ AS Revenue_Change_Pct,
    """ + _r("CASE WHEN coalesce(c0, 0.0) = 0 THEN 0.0 ELSE (c1 - c0) / abs(c0) * 100.0 END", 2) + """
      AS Operating_Contribution_Change_Pct
  FROM (SELECT Scenario, sum(Baseline_Revenue) AS r0, sum(Scenario_Revenue) AS r1,
          sum(Baseline_Operating_Contribution) AS c0, sum(Scenario_Operating_Contribution) AS c1
        FROM bridge GROUP BY Scenario)
)"""

PRODUCTION_CTE = """
plants AS (
  SELECT SkuId, count(*) AS MappingRows, CASE WHEN count(*) = 1 THEN max(PlantId) END AS PlantId
  FROM sku_plants GROUP BY SkuId
),
assigned AS (
  SELECT d.SkuId, p.PlantId, d.Demand AS DailyDemand FROM demand d LEFT JOIN plants p USING (SkuId)
),
batches AS (
  SELECT SkuId, Demand * 365.0 AS AnnualDemand,
    CASE WHEN Demand * 365.0 > 0 THEN sqrt(Demand * 365.0 * (2.0 * 500.0 / 0.5)) ELSE 0.0 END AS raw_eoq
  FROM demand
),
eoq AS (
  SELECT SkuId, AnnualDemand, least(raw_eoq, 10000.0) AS EOQ, raw_eoq <= 10000.0 AS CapacityFeasible FROM batches
),
schedule AS (
  SELECT a.SkuId, a.PlantId, a.DailyDemand, e.AnnualDemand, round_even(e.EOQ, 0) AS OptimalBatchSize_EOQ,
    round_even(a.DailyDemand * CAST(1.05 AS DOUBLE), 0) AS TargetDailyProduction, e.CapacityFeasible
  FROM assigned a JOIN eoq e USING (SkuId)
),
utilisation AS (
  SELECT PlantId, sum(DailyDemand * CAST(1.05 AS DOUBLE)) AS TotalDailyLoad, 10000.0::DOUBLE AS Capacity,
    """ + _r("sum(DailyDemand * CAST(1.05 AS DOUBLE)) / 10000.0 * 100.0", 2) + """ AS TargetUtilisationPct
  FROM schedule GROUP BY PlantId
),
production_summary AS (
  SELECT count(*) AS plants_analysed,
    coalesce(""" + _r("avg(TargetUtilisationPct)", 2) + """, 0.0) AS avg_target_utilisation
  FROM utilisation
)"""

ROUTING_CTE = """
clean AS (
  SELECT source, target, type, coalesce(cost, 50.0::DOUBLE) AS cost, coalesce(capacity, 'inf'::DOUBLE) AS capacity
  FROM (
    SELECT *, row_number() OVER (PARTITION BY source, target ORDER BY edge_seq DESC) AS rn
    FROM network_edges
    WHERE source IS NOT NULL AND target IS NOT NULL
      AND NOT regexp_matches(source, '^\\s*$') AND NOT regexp_matches(target, '^\\s*$')
  ) WHERE rn = 1
),
nodes AS (SELECT source AS Node FROM clean UNION SELECT target FROM clean),
endpoints AS (
  SELECT Node, CASE WHEN starts_with(Node, 'P_') THEN 'plant' WHEN starts_with(Node, 'Customer') THEN 'customer'
                    ELSE 'other' END AS Role
  FROM nodes
),
dests AS (
  SELECT Node FROM endpoints WHERE Role = 'customer'
  UNION ALL
  SELECT Node FROM nodes WHERE Node NOT IN (SELECT source FROM clean)
    AND NOT EXISTS (SELECT 1 FROM endpoints WHERE Role = 'customer')
),
paths(Source, node, path, cost, cap, hops) AS (
  SELECT Node, Node, [Node], 0.0::DOUBLE, 'inf'::DOUBLE, 0 FROM endpoints WHERE Role = 'plant'
  UNION ALL
  SELECT p.Source, e.target, list_append(p.path, e.target), p.cost + e.cost, least(p.cap, e.capacity), p.hops + 1
  FROM paths p JOIN clean e ON e.source = p.node
  WHERE NOT list_contains(p.path, e.target)
),
arrivals AS (
  SELECT Source, node AS Destination, array_to_string(path, ' -> ') AS Route, cost AS Path_Cost,
    CAST(hops AS BIGINT) AS Hops, cap AS Path_Capacity
  FROM paths WHERE hops > 0 AND node IN (SELECT Node FROM dests)
),
candidates AS (
  SELECT * FROM (
    SELECT Source, Destination,
      CAST(row_number() OVER (PARTITION BY Source, Destination ORDER BY Path_Cost, Hops, Route) AS INTEGER) AS Rank,
      Route, Path_Cost, Hops, Path_Capacity
    FROM arrivals
  ) WHERE Rank <= 5
),
scored AS (
  SELECT *, Path_Capacity > 50.0 AS Capacity_Feasible FROM candidates WHERE Hops <= 6
),
routes AS (
  SELECT c.Source, c.Destination, n.cnt AS Candidate_Route_Count, c.Route AS Selected_Route, c.Path_Cost,
    c.Hops AS Number_of_Hops, c.ok AS Capacity_Feasibility,
    CASE WHEN c.ok THEN 'Lowest cost feasible route' ELSE 'Shortest route (infeasible capacity)' END AS Selection_Reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY Source, Destination ORDER BY CASE WHEN ok THEN 0 ELSE 1 END, Rank) AS pick
    FROM (SELECT *, Hops <= 6 AND Path_Capacity > 50.0 AS ok FROM candidates)
  ) c JOIN (SELECT Source, Destination, count(*) AS cnt FROM candidates GROUP BY ALL) n USING (Source, Destination)
  WHERE c.pick = 1
),
routing_summary AS (
  SELECT (SELECT count(*) FROM endpoints WHERE Role = 'plant') AS total_plants,
    """ + _r("avg(Number_of_Hops)", 2) + """ AS average_network_hops,
    """ + _r("avg(Path_Cost)", 2) + """ AS average_path_cost,
    (SELECT count(*) FROM scored) AS total_candidate_routes_evaluated
  FROM routes HAVING count(*) > 0
)"""

ORDER_LINES_CTE = """
distinct_lines AS (
  SELECT OrderLineId, OrderId, OrderDate, SkuId, max(Qty) AS Qty FROM order_lines GROUP BY ALL
),
daily_sales AS (
  SELECT OrderDate AS Date, SkuId, sum(Qty) AS SalesOrderQty, count(*) AS Lines, count(DISTINCT OrderId) AS Orders
  FROM distinct_lines GROUP BY OrderDate, SkuId
)"""


def _with(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",".join(ctes)


DEMAND = (FACTS_CTE, ELIGIBILITY_CTE, POSITIONS_CTE, BASELINES_CTE, SELECTION_CTE)
THROUGH_METRICS = DEMAND + (METRICS_CTE,)
THROUGH_PACKS = DEMAND + (PACKS_CTE,)
THROUGH_FINANCE = THROUGH_PACKS + (FINANCE_CTE,)
THROUGH_PRODUCTION = THROUGH_PACKS + (PRODUCTION_CTE,)


def _q(ctes, body: str, recursive: bool = False) -> str:
    return _with(*ctes, recursive=recursive) + "\n" + body.strip() + "\n"


FACT_TABLE_SQL = _q((FACTS_CTE,), "SELECT * FROM facts")
DAILY_SALES_SQL = _q((ORDER_LINES_CTE,), "SELECT * FROM daily_sales")
DUPLICATE_FACT_KEYS_SQL = """
SELECT Date, SkuId, count(*) AS Rows, count(DISTINCT LoadedAt) AS Versions
FROM sku_daily GROUP BY Date, SkuId HAVING count(*) > 1
"""
DUPLICATE_MAPPING_KEYS_SQL = """
SELECT SkuId, count(*) AS Rows, count(DISTINCT PlantId) AS Plants FROM sku_plants GROUP BY SkuId HAVING count(*) > 1
"""
DUPLICATE_ORDER_LINES_SQL = """
SELECT OrderLineId, count(*) AS Copies, max(Qty) AS Qty FROM order_lines GROUP BY OrderLineId HAVING count(*) > 1
"""
UNMAPPED_SKUS_SQL = _q(
    (FACTS_CTE, ELIGIBILITY_CTE),
    """
SELECT e.SkuId, CASE WHEN p.n IS NULL THEN 'no_mapping' WHEN p.n > 1 THEN 'multiple_rows' ELSE 'null_plant' END AS Reason
FROM eligibility e LEFT JOIN (SELECT SkuId, count(*) AS n, max(PlantId) AS plant FROM sku_plants GROUP BY SkuId) p
  USING (SkuId)
WHERE e.Eligible AND (p.n IS NULL OR p.n > 1 OR p.plant IS NULL)
""",
)
ELIGIBILITY_SQL = _q((FACTS_CTE, ELIGIBILITY_CTE), "SELECT * FROM eligibility")
SPLIT_SQL = _q((FACTS_CTE, POSITIONS_CTE), "SELECT SkuId, Date, y, Split, Step FROM pos")


def _baseline_sql(model: str) -> str:
    return _q(
        (FACTS_CTE, POSITIONS_CTE, BASELINES_CTE),
        f"SELECT SkuId, Origin, Date, Step, {model} AS ForecastQty FROM base",
    )


LAG_FEATURES_SQL = _q(
    (FACTS_CTE, POSITIONS_CTE),
    """
SELECT SkuId, Date, Lag1, Lag7, y, Split FROM (
  SELECT SkuId, Date, y, Split,
    row_number() OVER w AS k, lag(y, 1) OVER w AS Lag1, lag(y, 7) OVER w AS Lag7
  FROM pos WHERE Split <> 'test'
  WINDOW w AS (PARTITION BY SkuId ORDER BY Date)
) WHERE k > 7
""",
)
VALIDATION_ERRORS_SQL = _q(DEMAND, "SELECT * FROM errs")
SELECTION_SQL = _q(DEMAND, "SELECT * FROM sel")
# Per model: SKUs, wins, mean validation WAPE and SKUs within one WAPE point (6 dp) of the winner.
MODEL_ACCURACY_SQL = _q(
    DEMAND,
    f"""
SELECT e.Model, count(*) AS SKUs, count(*) FILTER (WHERE e.Model = s.SelectedModel) AS Wins,
  avg(e.WAPE) AS Mean_Validation_WAPE,
  count(*) FILTER (WHERE {_R6.format(x="e.WAPE")} - {_R6.format(x="s.Validation_WAPE")} <= 1.0) AS Near_Winner_SKUs
FROM errs e JOIN sel s USING (SkuId)
GROUP BY e.Model
""",
)
REFIT_SQL = _q(DEMAND, "SELECT * FROM refit")
FORECAST_SQL = _q(DEMAND, "SELECT * FROM forecast")
METRICS_SQL = _q(THROUGH_METRICS, "SELECT * FROM metrics")
DEMAND_SUMMARY_SQL = _q(THROUGH_METRICS, "SELECT * FROM demand_summary")
MODEL_WINS_SQL = _q(
    THROUGH_METRICS, "SELECT SelectedModel, count(*) AS Wins FROM metrics GROUP BY SelectedModel ORDER BY Wins DESC, SelectedModel"
)
DRILLDOWN_SQL = _q(
    DEMAND,
    """
SELECT f.Date, f.SkuId, a.SalesOrderQty AS Actual, f.ForecastQty, f.CI_Lower, f.CI_Upper, f.SelectedModel
FROM forecast f LEFT JOIN facts a ON a.SkuId = f.SkuId AND a.Date = f.Date
WHERE f.SkuId = 'SKU_00000000' ORDER BY f.Date
""",
)
ORDER_LINE_FORECAST_SQL = _with(
    ORDER_LINES_CTE,
    "\nfacts AS (SELECT Date, SkuId, SalesOrderQty FROM daily_sales)",
    ELIGIBILITY_CTE,
    POSITIONS_CTE,
    BASELINES_CTE,
    SELECTION_CTE,
) + "\nSELECT * FROM forecast\n"
MEAN_DEMAND_SQL = _q(THROUGH_PACKS, "SELECT SkuId, Demand FROM demand")
VELOCITY_CLASSES_SQL = _q(THROUGH_PACKS, "SELECT * FROM classes")
COVERAGE_SQL = _q(THROUGH_PACKS, "SELECT SkuId, VelocityClass, CoverageDays, RawTarget FROM packs_raw")
PACKS_SQL = _q(THROUGH_PACKS, "SELECT * FROM packs")
VELOCITY_COUNTS_SQL = _q(
    THROUGH_PACKS,
    """
SELECT count(*) FILTER (WHERE VelocityClass = 'fast_mover') AS fast_movers,
  count(*) FILTER (WHERE VelocityClass = 'medium_mover') AS medium_movers,
  count(*) FILTER (WHERE VelocityClass = 'slow_mover') AS slow_movers
FROM packs
""",
)
# Latest stock reading per forecast SKU, its days of cover at mean daily demand, and the class target check.
STOCK_COVER_SQL = _q(
    THROUGH_PACKS,
    """
SELECT t.SkuId, t.VelocityClass, t.CoverageDays, s.Stock_Date, s.OnHandQty, t.Demand,
  CASE WHEN t.Demand > 0 THEN s.OnHandQty / t.Demand END AS Cover_Days,
  (CASE WHEN t.Demand > 0 THEN s.OnHandQty / t.Demand END) < t.CoverageDays AS Below_Target
FROM targets t LEFT JOIN (
  SELECT SkuId, max(Date) AS Stock_Date, arg_max(OnHandQty, Date) AS OnHandQty
  FROM facts WHERE OnHandQty IS NOT NULL GROUP BY SkuId
) s USING (SkuId)
""",
)
AVERAGES_SQL = _q(THROUGH_FINANCE, "SELECT * FROM averages")
PARAMETERS_SQL = _q(THROUGH_FINANCE, "SELECT * FROM params")
INPUTS_SQL = _q(THROUGH_FINANCE, "SELECT * FROM inputs")
BASELINE_SQL = _q(
    THROUGH_FINANCE,
    """
SELECT SkuId, Scenario, Baseline_Units, Baseline_Revenue, Baseline_COGS, Baseline_Overhead, Baseline_Carrying_Cost,
  Baseline_Operating_Contribution FROM fin5
""",
)
SCENARIO_SQL = _q(
    THROUGH_FINANCE,
    """
SELECT SkuId, Scenario, Scenario_Units, Scenario_Revenue, Volume_COGS, Scenario_COGS, Scenario_Operating_Overhead,
  Scenario_Carrying_Cost FROM fin5
""",
)
BRIDGE_SQL = _q(THROUGH_FINANCE, "SELECT * FROM bridge")
FINANCIAL_SUMMARY_SQL = _q(THROUGH_FINANCE, "SELECT * FROM fin_summary")
FINANCIAL_JOB_SQL = _q(
    THROUGH_FINANCE,
    """
SELECT SkuId, Scenario, Baseline_Revenue, Scenario_Revenue, Baseline_Operating_Contribution,
  Scenario_Operating_Contribution, Total_Contribution_Change, Operating_Contribution_Change_Pct FROM bridge
""",
)
TOP_SKUS_SQL = _q(
    THROUGH_FINANCE,
    f"""
SELECT Scenario, Rank, SkuId, Operating_Contribution_Change_Pct, Total_Contribution_Change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Scenario
    ORDER BY {_R6.format(x="Operating_Contribution_Change_Pct")} DESC, SkuId) AS INTEGER) AS Rank
  FROM bridge WHERE Operating_Contribution_Change_Pct IS NOT NULL
) WHERE Rank <= 10
""",
)
ASSIGNED_SQL = _q(THROUGH_PRODUCTION, "SELECT * FROM assigned")
EOQ_SQL = _q(THROUGH_PRODUCTION, "SELECT * FROM eoq")
SCHEDULE_SQL = _q(THROUGH_PRODUCTION, "SELECT * FROM schedule")
UTILISATION_SQL = _q(THROUGH_PRODUCTION, "SELECT * FROM utilisation")
PRODUCTION_SUMMARY_SQL = _q(THROUGH_PRODUCTION, "SELECT * FROM production_summary")
CLEAN_EDGES_SQL = _q((ROUTING_CTE,), "SELECT * FROM clean", recursive=True)
ENDPOINTS_SQL = _q((ROUTING_CTE,), "SELECT * FROM endpoints", recursive=True)
REACHABLE_SQL = _q(
    (ROUTING_CTE,),
    "SELECT Source, Destination, min(Hops) AS MinHops FROM arrivals GROUP BY Source, Destination",
    recursive=True,
)
CANDIDATES_SQL = _q((ROUTING_CTE,), "SELECT * FROM candidates", recursive=True)
SCORED_SQL = _q((ROUTING_CTE,), "SELECT * FROM scored", recursive=True)
ROUTES_SQL = _q((ROUTING_CTE,), "SELECT * FROM routes", recursive=True)
# Per edge: the chosen routes whose least edge capacity it equals (finite capacities only).
BOTTLENECK_EDGES_SQL = _q(
    (ROUTING_CTE,),
    """
SELECT source, target, capacity, count(*) AS Bottleneck_Routes FROM (
  SELECT c.source, c.target, c.capacity,
    min(c.capacity) OVER (PARTITION BY h.route_from, h.route_to) AS least_capacity
  FROM (
    SELECT route_from, route_to, parts[i] AS hop_from, parts[i + 1] AS hop_to FROM (
      SELECT route_from, route_to, parts, unnest(generate_series(1, len(parts) - 1)) AS i
      FROM (
        SELECT Source AS route_from, Destination AS route_to, string_split(Selected_Route, ' -> ') AS parts
        FROM routes
      )
    )
  ) h JOIN clean c ON c.source = h.hop_from AND c.target = h.hop_to
)
WHERE capacity = least_capacity AND least_capacity < 'inf'::DOUBLE
GROUP BY source, target, capacity
""",
    recursive=True,
)
ROUTING_SUMMARY_SQL = _q((ROUTING_CTE,), "SELECT * FROM routing_summary", recursive=True)
PLAN_ROWS_SQL = _q(
    THROUGH_FINANCE + (METRICS_CTE, PRODUCTION_CTE),
    """
SELECT b.SkuId, b.Scenario, m.SelectedModel, m.Test_WAPE, p.VelocityClass, p.RecommendedPackQty, p.CasesNeeded,
  s.PlantId, s.OptimalBatchSize_EOQ, s.TargetDailyProduction, s.CapacityFeasible,
  b.Scenario_Operating_Contribution, b.Total_Contribution_Change
FROM bridge b JOIN metrics m USING (SkuId) JOIN packs p USING (SkuId) JOIN schedule s USING (SkuId)
""",
)

# Stage metrics of a full run (three baseline models, active scenario 'base') in long form.
_RUN_METRIC_ROWS = (
    ("Demand Intelligence", "demand_summary",
     ("Global_Test_WAPE", "Global_Test_MAE", "SKUs_Forecasted", "Excluded_SKUs", "RF_Win_Rate")),
    ("Pack Size Optimization", "velocity_counts", ("fast_movers", "medium_movers", "slow_movers")),
    ("Financial Impact", "active_finance", ("Revenue_Change_Pct", "Operating_Contribution_Change_Pct")),
    ("Production Planning", "production_summary", ("plants_analysed", "avg_target_utilisation")),
    ("Dispatch Optimization", "routing_summary",
     ("total_plants", "average_network_hops", "average_path_cost", "total_candidate_routes_evaluated")),
)


def _run_metrics_cte() -> str:
    rows = [
        "SELECT 'Financial Impact' AS Agent, 'Scenario' AS Metric, CAST(NULL AS DOUBLE) AS Value, Scenario AS ValueText"
        " FROM active_finance"
    ]
    for agent, table, metrics in _RUN_METRIC_ROWS:
        for m in metrics:
            rows.append(
                f"SELECT '{agent}', '{m}', CAST({m} AS DOUBLE), CAST(NULL AS VARCHAR) FROM {table} WHERE {m} IS NOT NULL"
            )
    union = "\n  UNION ALL ".join(rows)
    return f"""
velocity_counts AS (
  SELECT count(*) FILTER (WHERE VelocityClass = 'fast_mover') AS fast_movers,
    count(*) FILTER (WHERE VelocityClass = 'medium_mover') AS medium_movers,
    count(*) FILTER (WHERE VelocityClass = 'slow_mover') AS slow_movers
  FROM packs
),
active_finance AS (SELECT * FROM fin_summary WHERE Scenario = 'base'),
run_metrics AS (
  {union}
)"""


THROUGH_RUN = THROUGH_FINANCE + (METRICS_CTE, PRODUCTION_CTE, ROUTING_CTE, _run_metrics_cte())
RUN_METRICS_SQL = _q(THROUGH_RUN, "SELECT * FROM run_metrics", recursive=True)


def _metric(agent: str, metric: str) -> str:
    return f"max(Value) FILTER (WHERE Agent = '{agent}' AND Metric = '{metric}')"


# Dashboard headline figures of the run at 1 dp.
KPI_OVERVIEW_SQL = _q(
    THROUGH_RUN,
    f"""
SELECT max(ValueText) FILTER (WHERE Agent = 'Financial Impact' AND Metric = 'Scenario') AS Scenario,
  {_r(_metric("Financial Impact", "Operating_Contribution_Change_Pct"), 1)} AS Contribution_Change_Pct,
  {_r(_metric("Financial Impact", "Revenue_Change_Pct"), 1)} AS Revenue_Change_Pct,
  {_r(_metric("Dispatch Optimization", "average_network_hops"), 1)} AS Average_Network_Hops,
  {_r(_metric("Demand Intelligence", "Global_Test_WAPE"), 1)} AS Global_Test_WAPE
FROM run_metrics
""",
    recursive=True,
)

# One explanation per model choice, pack and route; numbers rounded half-even before formatting.
DECISION_LOG_SQL = _q(
    THROUGH_PACKS + (ROUTING_CTE,),
    f"""
SELECT 'Demand Intelligence' AS agent, printf('Model Selection (%s)', SkuId) AS action,
  printf('Selected %s (WAPE: %s%%) because validation WAPE was lower than %s (WAPE: %s%%).',
    SelectedModel, printf('%.1f', {_r("Validation_WAPE", 1)}), coalesce(RunnerUp, 'None'),
    printf('%.1f', {_r("coalesce(RunnerUp_WAPE, 0.0)", 1)})) AS details
FROM sel
UNION ALL
SELECT 'Pack Size Optimization', printf('Pack Size Recommendation (%s)', SkuId),
  printf('Selected %d units because it satisfies MOQ 100 and case multiple 12.', RecommendedPackQty)
FROM packs
UNION ALL
SELECT 'Dispatch Optimization', printf('Route Selection (%s -> %s)', Source, Destination),
  printf('Selected %s out of %d candidates. Cost: %s. Capacity > 50 requirement met: %s. Reason: %s.',
    Selected_Route, Candidate_Route_Count,
    CASE WHEN abs(Path_Cost) < 1e7 THEN CAST(Path_Cost AS VARCHAR) ELSE printf('%.1f', Path_Cost) END,
    CASE WHEN Capacity_Feasibility THEN 'True' ELSE 'False' END, Selection_Reason)
FROM routes
""",
    recursive=True,
)

OUTLOOK_CTE = """
outlook AS (
  SELECT SkuId, CAST(e + CAST(h + 1 AS INTEGER) AS DATE) AS Date, SelectedModel, h,
    CASE SelectedModel WHEN 'naive_last' THEN t[7] WHEN 'rolling_mean_7d' THEN m ELSE t[CAST(h % 7 AS INTEGER) + 1] END AS ForecastQty
  FROM (
    SELECT SkuId, max(Date) AS e, avg(y) AS m, list(y ORDER BY Date) AS t FROM pos WHERE FromEnd <= 7 GROUP BY SkuId
  ) JOIN sel USING (SkuId) CROSS JOIN range(30) AS d(h)
)"""
OUTLOOK_SQL = _q(
    DEMAND + (OUTLOOK_CTE,),
    """
    SELECT SkuId, Date, SelectedModel, ForecastQty,
      greatest(0.0, 0.8 * ForecastQty) AS CI_Lower, 1.2 * ForecastQty AS CI_Upper FROM outlook
    """,
)
REPLENISHMENT_CTE = """
course AS (
  SELECT p.SkuId, CAST(-1 AS BIGINT) AS h, CAST(NULL AS DATE) AS Date, CAST(0 AS BIGINT) AS Packs,
    CAST(p.RecommendedPackQty AS BIGINT) AS pack, coalesce(s.OnHandQty, 0.0) AS StockAfter
  FROM packs p LEFT JOIN (
    SELECT SkuId, arg_max(OnHandQty, Date) AS OnHandQty FROM facts WHERE OnHandQty IS NOT NULL GROUP BY SkuId
  ) s USING (SkuId)
  UNION ALL
  SELECT SkuId, h, Date, Packs, pack, round(l + Packs * pack, 6) FROM (
    SELECT SkuId, h, Date, pack, l, CAST(CASE WHEN l < 0 THEN ceil(-l / pack) ELSE 0 END AS BIGINT) AS Packs FROM (
      SELECT c.SkuId, o.h, o.Date, c.pack, round(c.StockAfter - o.ForecastQty, 6) AS l
      FROM course c JOIN outlook o ON o.SkuId = c.SkuId AND o.h = c.h + 1
    )
  )
)"""
REPLENISHMENT_SQL = _q(
    THROUGH_PACKS + (OUTLOOK_CTE, REPLENISHMENT_CTE),
    "SELECT SkuId, Date, Packs, Packs * pack AS OrderQty, StockAfter FROM course WHERE Packs > 0",
    recursive=True,
)
ROLLING_BACKTEST_SQL = _q(
    DEMAND,
    """
    SELECT SkuId, Model, Folds, WAPE,
      row_number() OVER (PARTITION BY SkuId ORDER BY round(WAPE, 6), Model) = 1 AS Selected
    FROM (
      SELECT SkuId, Model, count(DISTINCT fold) AS Folds,
        CASE WHEN sum(y) = 0 THEN 0.0 ELSE sum(abs(y - p)) / sum(y) * 100.0 END AS WAPE
      FROM (
        SELECT r.SkuId, r.fold, r.y, m.Model,
          CASE m.Model WHEN 'naive_last' THEN t[7] WHEN 'rolling_mean_7d' THEN list_avg(t)
            ELSE t[CAST((60 + 30 * r.fold - r.FromEnd) % 7 AS INTEGER) + 1] END AS p
        FROM (
          SELECT a.SkuId, a.y, a.FromEnd, (a.FromEnd - 31) // 30 AS fold, list(b.y ORDER BY b.Date) AS t
          FROM pos a JOIN pos b ON a.SkuId = b.SkuId
            AND b.FromEnd BETWEEN 61 + 30 * ((a.FromEnd - 31) // 30) AND 67 + 30 * ((a.FromEnd - 31) // 30)
          WHERE a.FromEnd > 30 AND a.Rows - 60 - 30 * ((a.FromEnd - 31) // 30) >= 90
          GROUP BY ALL
        ) r CROSS JOIN (VALUES ('naive_last'), ('rolling_mean_7d'), ('seasonal_naive_7d')) AS m(Model)
      ) GROUP BY SkuId, Model
    )
    """,
)
PLANT_GROUP_LOAD_SQL = _q(
    THROUGH_PACKS,
    """
    SELECT PlantId, ProductGroup, count(*) AS Skus, sum(1.05 * Demand) AS TargetDailyProduction,
      sum(1.05 * Demand) / 10000.0 * 100.0 AS CapacitySharePct
    FROM demand LEFT JOIN (
      SELECT SkuId, min(PlantId) AS PlantId, nullif(upper(trim(min(ProductGroup))), '') AS ProductGroup
      FROM sku_plants GROUP BY SkuId HAVING count(*) = 1
    ) USING (SkuId) GROUP BY PlantId, ProductGroup
    """,
)
RECONCILIATION_SQL = _q(
    (FACTS_CTE, ORDER_LINES_CTE),
    """
    SELECT Date, SkuId, FactQty, LineQty, coalesce(LineQty, 0) - coalesce(FactQty, 0) AS Difference,
      CASE WHEN FactQty IS NULL THEN 'missing_in_facts' WHEN LineQty IS NULL THEN 'missing_in_lines' ELSE 'different' END AS Issue
    FROM (SELECT Date, SkuId, SalesOrderQty AS FactQty FROM facts)
    FULL JOIN (SELECT Date, SkuId, SalesOrderQty AS LineQty FROM daily_sales) USING (Date, SkuId)
    WHERE abs(coalesce(LineQty, 0) - coalesce(FactQty, 0)) > 0.000001
    """,
)
_PLAN_SQL = _q(THROUGH_PACKS, "SELECT SkuId, SelectedModel AS m, VelocityClass AS c, RecommendedPackQty AS p FROM packs JOIN sel USING (SkuId)")
_EARLIER_PLAN_SQL = _PLAN_SQL.replace(
    "FROM sku_daily", "FROM (SELECT * FROM sku_daily WHERE LoadedAt < TIMESTAMP '2025-10-01 00:00:00')"
)
PLAN_CHANGES_SQL = f"""
SELECT coalesce(b.SkuId, a.SkuId) AS SkuId,
  CASE WHEN b.SkuId IS NULL THEN 'new' WHEN a.SkuId IS NULL THEN 'dropped'
    WHEN (b.m, b.c, b.p) IS DISTINCT FROM (a.m, a.c, a.p) THEN 'changed' ELSE 'same' END AS Change,
  b.m AS Model_Before, a.m AS Model_After, b.c AS Class_Before, a.c AS Class_After, b.p AS Pack_Before, a.p AS Pack_After
FROM ({_EARLIER_PLAN_SQL}) b FULL JOIN ({_PLAN_SQL}) a ON a.SkuId = b.SkuId
"""
NETWORK_LOAD_SQL = _q(
    (ROUTING_CTE,),
    """
    SELECT d.source, d.target, c.capacity AS Capacity, sum(u) AS TotalUnits, count(*) AS LoadedDays, max(u) AS PeakDayUnits,
      count(*) FILTER (WHERE u > c.capacity) AS DaysOverCapacity
    FROM (
      SELECT n[i] AS source, n[i + 1] AS target, OrderDate, sum(Qty) AS u
      FROM (
        SELECT l.OrderDate, l.Qty, string_split(r.Selected_Route, ' -> ') AS n,
          unnest(range(1, len(string_split(r.Selected_Route, ' -> ')))) AS i
        FROM (SELECT DISTINCT OrderLineId, OrderDate, SkuId, CustomerId, Qty FROM order_lines
              WHERE lower(trim(coalesce(Status, ''))) <> 'cancelled') l
        JOIN (SELECT SkuId, min(PlantId) AS PlantId FROM sku_plants GROUP BY SkuId HAVING count(*) = 1) p USING (SkuId)
        JOIN routes r ON r.Source = p.PlantId AND r.Destination = l.CustomerId
      ) GROUP BY ALL
    ) d JOIN clean c ON c.source = d.source AND c.target = d.target
    GROUP BY ALL
    """,
    recursive=True,
)

_LINES_CTE = """
lines AS (
  SELECT DISTINCT OrderLineId, OrderId, OrderDate, SkuId, CustomerId, Qty, UnitPrice, lower(trim(Status, E' \\t\\n\\r')) AS status
  FROM order_lines
)"""

ORDER_LINE_DISCOUNTS_SQL = _q(
    (FACTS_CTE, _LINES_CTE),
    """
    SELECT l.OrderLineId, l.SkuId, l.OrderDate, l.UnitPrice, p.Price AS ListPrice, p.Date AS PriceDate,
      CASE WHEN p.Price > 0 THEN (p.Price - l.UnitPrice) / p.Price * 100 END AS DiscountPct
    FROM lines l ASOF LEFT JOIN (SELECT * FROM facts WHERE Price IS NOT NULL AND Promotional_Flag = 0) p
      ON l.SkuId = p.SkuId AND l.OrderDate >= p.Date
    """,
)

PROMOTION_EFFECT_SQL = _q(
    (
        FACTS_CTE,
        _LINES_CTE,
        """
starts AS (
  SELECT SkuId, Date, coalesce(Date - lag(Date) OVER w > 7, true) AS new
  FROM facts WHERE Promotional_Flag = 1 WINDOW w AS (PARTITION BY SkuId ORDER BY Date)
),
campaigns AS (
  SELECT SkuId, min(Date) AS s, max(Date) AS e, min(Date) - CAST(max(Date) - min(Date) + 1 AS INTEGER) AS b
  FROM (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY SkuId ORDER BY Date) AS k FROM starts) GROUP BY SkuId, k
)""",
    ),
    """
    SELECT c.SkuId, c.s AS StartDate, c.e AS EndDate,
      coalesce(sum(Qty) FILTER (WHERE OrderDate >= s), 0.0) AS Units,
      coalesce(sum(Qty) FILTER (WHERE OrderDate < s), 0.0) AS UnitsBefore,
      CASE WHEN UnitsBefore <> 0 THEN (Units - UnitsBefore) / UnitsBefore * 100 END AS ChangePct,
      len(list_filter(
        coalesce(list(DISTINCT CustomerId) FILTER (WHERE OrderDate >= s AND CustomerId IS NOT NULL), []),
        lambda x: NOT list_contains(coalesce(list(DISTINCT CustomerId) FILTER (WHERE OrderDate < s), []), x)
      )) AS NewCustomers
    FROM campaigns c LEFT JOIN (SELECT * FROM lines WHERE status <> 'cancelled') l
      ON l.SkuId = c.SkuId AND l.OrderDate BETWEEN c.b AND c.e
    GROUP BY ALL
    """,
)

ORACLE_SQL = {
    "order_line_discounts": ORDER_LINE_DISCOUNTS_SQL,
    "promotion_effect": PROMOTION_EFFECT_SQL,
    "network_demand_load": NETWORK_LOAD_SQL,
    "demand_outlook": OUTLOOK_SQL,
    "replenishment_plan": REPLENISHMENT_SQL,
    "rolling_origin_backtest": ROLLING_BACKTEST_SQL,
    "plant_group_load": PLANT_GROUP_LOAD_SQL,
    "sales_reconciliation": RECONCILIATION_SQL,
    "plan_changes": PLAN_CHANGES_SQL,
    "fact_ingest_upsert": FACT_TABLE_SQL,
    "daily_sales_from_order_lines": DAILY_SALES_SQL,
    "demand_forecast_job": FORECAST_SQL,
    "pack_sizing_job": PACKS_SQL,
    "financial_scenario_job": FINANCIAL_JOB_SQL,
    "production_planning_job": SCHEDULE_SQL,
    "supply_plan_run": PLAN_ROWS_SQL,
    "duplicate_fact_keys": DUPLICATE_FACT_KEYS_SQL,
    "duplicate_mapping_keys": DUPLICATE_MAPPING_KEYS_SQL,
    "duplicate_order_lines": DUPLICATE_ORDER_LINES_SQL,
    "unmapped_forecast_skus": UNMAPPED_SKUS_SQL,
    "history_eligibility": ELIGIBILITY_SQL,
    "chronological_split": SPLIT_SQL,
    "forecast_naive": _baseline_sql("naive_last"),
    "forecast_rolling_mean": _baseline_sql("rolling_mean_7d"),
    "forecast_seasonal_naive": _baseline_sql("seasonal_naive_7d"),
    "lag_features": LAG_FEATURES_SQL,
    "validation_errors": VALIDATION_ERRORS_SQL,
    "select_model": SELECTION_SQL,
    "forecast_model_accuracy": MODEL_ACCURACY_SQL,
    "refit_forecast": REFIT_SQL,
    "forecast_bands": FORECAST_SQL,
    "forecast_metrics": METRICS_SQL,
    "demand_summary": DEMAND_SUMMARY_SQL,
    "model_win_counts": MODEL_WINS_SQL,
    "forecast_drilldown": DRILLDOWN_SQL,
    "order_line_demand_forecast": ORDER_LINE_FORECAST_SQL,
    "mean_daily_forecast": MEAN_DEMAND_SQL,
    "velocity_classes": VELOCITY_CLASSES_SQL,
    "coverage_targets": COVERAGE_SQL,
    "pack_recommendations": PACKS_SQL,
    "velocity_counts": VELOCITY_COUNTS_SQL,
    "stock_cover_days": STOCK_COVER_SQL,
    "sku_history_averages": AVERAGES_SQL,
    "scenario_parameters": PARAMETERS_SQL,
    "scenario_inputs": INPUTS_SQL,
    "baseline_contribution": BASELINE_SQL,
    "scenario_contribution": SCENARIO_SQL,
    "contribution_bridge": BRIDGE_SQL,
    "financial_summary": FINANCIAL_SUMMARY_SQL,
    "top_contribution_skus": TOP_SKUS_SQL,
    "assign_plants": ASSIGNED_SQL,
    "economic_batch_size": EOQ_SQL,
    "production_schedule": SCHEDULE_SQL,
    "plant_utilisation": UTILISATION_SQL,
    "production_summary": PRODUCTION_SUMMARY_SQL,
    "clean_edges": CLEAN_EDGES_SQL,
    "network_endpoints": ENDPOINTS_SQL,
    "reachable_pairs": REACHABLE_SQL,
    "candidate_routes": CANDIDATES_SQL,
    "score_routes": SCORED_SQL,
    "select_routes": ROUTES_SQL,
    "routing_job": ROUTES_SQL,
    "routing_summary": ROUTING_SUMMARY_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "kpi_overview": KPI_OVERVIEW_SQL,
    "decision_log": DECISION_LOG_SQL,
    "route_bottleneck_edges": BOTTLENECK_EDGES_SQL,
}
