import datetime

import pytest

from supplyplan.operators import outlook, routing
from supplyplan.plans import queries
from supplyplan.plans.reports import plan_changes
from supplyplan.schemas import MAPPINGS, ORDER_LINES, RAW_EDGES

START = datetime.date(2024, 1, 1)


def history(spark, quantities, stock=None):
    rows = [("A", START + datetime.timedelta(days=i), float(q), stock) for i, q in enumerate(quantities)]
    return spark.createDataFrame(rows, "SkuId string, Date date, SalesOrderQty double, OnHandQty double")


@pytest.mark.parametrize(("model", "expected"), [("naive_last", [7.0] * 8), ("rolling_mean_7d", [4.0] * 8), ("seasonal_naive_7d", [1, 2, 3, 4, 5, 6, 7, 1])])
def test_outlook_continues_after_the_last_row(spark, model, expected):
    chosen = spark.createDataFrame([("A", model)], "SkuId string, SelectedModel string")
    rows = outlook.demand_outlook(history(spark, [9.0] * 143 + [1, 2, 3, 4, 5, 6, 7]), chosen, days=8).orderBy("Date").collect()
    assert [r.ForecastQty for r in rows] == expected
    assert rows[0].Date == START + datetime.timedelta(days=150)


def test_packs_arrive_on_the_day_stock_would_run_out(spark):
    days = [("A", START + datetime.timedelta(days=i), q) for i, q in enumerate([4.0, 6.0, 1.0, 30.0, 0.0])]
    ahead = spark.createDataFrame(days, "SkuId string, Date date, ForecastQty double")
    packs = spark.createDataFrame([("A", 12)], "SkuId string, RecommendedPackQty long")
    rows = outlook.replenishment_plan(history(spark, [1.0], stock=10.0), ahead, packs).orderBy("Date").collect()
    assert [(r.Date.day, r.Packs, r.OrderQty, r.StockAfter) for r in rows] == [(3, 1, 12, 11.0), (4, 2, 24, 5.0)]


def test_backtest_scores_every_full_block(spark):
    rows = outlook.rolling_backtest(history(spark, [2.0] * 215)).collect()
    assert {(r.Model, r.Folds, r.WAPE, r.Selected) for r in rows} == {
        ("naive_last", 3, 0.0, True), ("rolling_mean_7d", 3, 0.0, False), ("seasonal_naive_7d", 3, 0.0, False),
    }


def test_plan_changes_names_new_dropped_and_changed_skus(spark):
    ddl = "SkuId string, Model string, Class string, Pack long"
    before = spark.createDataFrame([("A", "m", "fast", 12), ("B", "m", "fast", 12), ("C", "m", None, 12)], ddl)
    after = spark.createDataFrame([("B", "m", "slow", 12), ("C", "m", None, 12), ("D", "m", "fast", 12)], ddl)
    assert {r.SkuId: r.Change for r in plan_changes(before, after).collect()} == {"A": "dropped", "B": "changed", "C": "same", "D": "new"}


def test_lines_that_cannot_travel_are_named(spark):
    lines = spark.createDataFrame(
        [(1, "A", "C1", 5.0, "open"), (1, "A", "C1", 5.0, "open"), (2, "A", None, 5.0, "open"), (3, "B", "C1", 5.0, None),
         (4, "A", "C2", 5.0, "shipped"), (5, "A", "C1", 5.0, " Cancelled ")],
        "OrderLineId long, SkuId string, CustomerId string, Qty double, Status string",
    ).selectExpr("*", "date'2024-01-01' AS OrderDate")
    mappings = spark.createDataFrame([("A", "P_1")], "SkuId string, PlantId string")
    routes = spark.createDataFrame([("P_1", "C1", "P_1 -> C1")], "Source string, Destination string, Selected_Route string")
    shipped = routing.shipped_lines(lines, mappings, routes)
    assert sorted((r.OrderLineId, r.Reason) for r in shipped.collect()) == [(1, None), (2, "no_customer"), (3, "no_plant"), (4, "no_route")]


def test_network_load_places_the_order_lines_once(spark, tmp_path, monkeypatch):
    line = lambda k, customer, qty: (k, k, START, "A", customer, qty, 1.0, 0, "open", datetime.datetime(2024, 1, 1))
    tables = {
        "order_lines": ([line(1, "Customer_1", 5.0), line(2, "Customer_1", 6.0), line(3, "Customer_2", 7.0)], ORDER_LINES),
        "sku_plants": ([("A", "P_1", None, None)], MAPPINGS),
        "network_edges": ([("P_1", "Customer_1", None, 1.0, 10.0, 0)], RAW_EDGES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write, readers = queries._write, []

    def watched(spark, label, results):
        readers.extend(name for name, df in results.items() if any("order_lines.parquet" in f for f in df.inputFiles()))
        return write(spark, label, results)

    monkeypatch.setattr(queries, "_write", watched)
    load = queries.network_demand_load(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in load] == [("P_1", "Customer_1", 10.0, 11.0, 1, 11.0, 1)]
    assert len(readers) == 1


def test_a_second_ingest_merges_into_the_same_table(spark, data_dir, tmp_path):
    first = queries.fact_ingest_upsert(spark, f"{data_dir}/sf0.001", str(tmp_path / "facts")).count()
    assert queries.fact_ingest_upsert(spark, f"{data_dir}/sf0.001", str(tmp_path / "facts")).count() == first
    assert spark.read.parquet(str(tmp_path / "facts" / "quarantine")).where("SalesOrderQty IS NOT NULL").isEmpty()
