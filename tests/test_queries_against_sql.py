"""Each query with reference SQL, run on the smallest table set and compared with DuckDB."""

import pytest
from compare import compare

from supplyplan.plans import queries as q
from supplyplan.plans.oracle import ORACLE_SQL

ORDERED = {"model_win_counts", "forecast_drilldown"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    diff = compare(getattr(q, name)(spark, root), root, ORACLE_SQL[name], ordered=name in ORDERED)
    assert diff is None, diff


# Queries most exposed to nulls, repeated rows and repeated keys, on the small odd table set.
ODD_SET = (
    "fact_ingest_upsert",
    "daily_sales_from_order_lines",
    "duplicate_fact_keys",
    "duplicate_mapping_keys",
    "duplicate_order_lines",
    "unmapped_forecast_skus",
    "history_eligibility",
    "sku_history_averages",
    "scenario_parameters",
    "clean_edges",
    "network_endpoints",
    "stock_cover_days",
    "route_bottleneck_edges",
    "plant_group_load",
    "sales_reconciliation",
    "demand_outlook",
    "network_demand_load",
    "order_line_discounts",
    "promotion_effect",
)


@pytest.mark.parametrize("name", ODD_SET)
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    diff = compare(getattr(q, name)(spark, root), root, ORACLE_SQL[name])
    assert diff is None, diff
