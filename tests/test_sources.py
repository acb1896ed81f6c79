import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from supplyplan.operators.quality import DuplicateKeyError, duplicate_fact_keys, duplicate_mapping_keys, require_empty
from supplyplan.schemas import RAW_FACTS
from supplyplan.sources import csv_io, wide
from supplyplan.sources.facts import FactStore, latest_versions, resolve_facts
from supplyplan.sources.order_lines import DailySalesStore, daily_sales, duplicate_order_lines
from supplyplan.sources.store import DatePartitionedStore
from supplyplan.streaming.upserts import run_fact_stream, run_sales_stream

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 3)
T0 = dt.datetime(2024, 3, 1, 8, 0)


def raw_fact(date, sku, sales, loaded, price=1.0):
    return (date, sku, sales, 0.0, 0.0, 0.0, 5.0, 2.0, price, 0, loaded)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_FACTS)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_keys_are_reported(spark):
    facts = raw_df(spark, [raw_fact(D1, "A", 1.0, T0), raw_fact(D1, "A", 2.0, T0 + dt.timedelta(hours=1)), raw_fact(D1, "B", 1.0, T0)])
    dups = duplicate_fact_keys(facts).collect()
    assert [(r.SkuId, r.Rows, r.Versions) for r in dups] == [("A", 2, 2)]
    with pytest.raises(DuplicateKeyError):
        require_empty(duplicate_fact_keys(facts), "facts")
    require_empty(duplicate_fact_keys(resolve_facts(facts)), "facts")
    mappings = spark.createDataFrame([("A", "P_1"), ("A", "P_2"), ("B", "P_1")], "SkuId string, PlantId string")
    assert [(r.SkuId, r.Rows, r.Plants) for r in duplicate_mapping_keys(mappings).collect()] == [("A", 2, 2)]


def test_latest_version_wins_and_null_sales_are_quarantined(spark):
    rows = [
        raw_fact(D1, "A", 1.0, T0),
        raw_fact(D1, "A", 7.0, T0 + dt.timedelta(days=3)),
        raw_fact(D1, "A", 7.0, T0 + dt.timedelta(days=3)),
        raw_fact(D2, "A", 4.0, T0),
        raw_fact(D2, "A", None, T0 + dt.timedelta(days=1)),
        raw_fact(D1, "a ", 0.0, T0),
    ]
    facts = {(r.Date, r.SkuId): r for r in resolve_facts(raw_df(spark, rows)).collect()}
    assert set(facts) == {(D1, "A"), (D1, "a ")}
    assert facts[(D1, "A")].SalesOrderQty == 7.0
    # A zero-sales row is kept.
    assert facts[(D1, "a ")].SalesOrderQty == 0.0


def test_fact_store_is_idempotent_and_order_free(spark, scratch):
    rows = [raw_fact(D1, "A", 1.0, T0), raw_fact(D2, "A", 2.0, T0), raw_fact(D1, "B", None, T0)]
    later = [raw_fact(D1, "A", 5.0, T0 + dt.timedelta(days=2)), raw_fact(D1, "B", 3.0, T0 + dt.timedelta(days=2))]
    one = FactStore(spark, os.path.join(scratch, "one"))
    one.merge(raw_df(spark, rows))
    assert sorted((r.SkuId for r in one.quarantine().collect())) == ["B"]
    one.merge(raw_df(spark, later))
    before = sorted_rows(one.facts())
    one.merge(raw_df(spark, later))
    one.merge(raw_df(spark, rows + later))
    assert sorted_rows(one.facts()) == before
    other = FactStore(spark, os.path.join(scratch, "other"))
    other.merge(raw_df(spark, later))
    other.merge(raw_df(spark, rows))
    assert sorted_rows(other.facts()) == before
    assert {(r.SkuId, r.SalesOrderQty) for r in other.facts().where(F.col("Date") == D1).collect()} == {("A", 5.0), ("B", 3.0)}
    assert other.quarantine().count() == 0


def lines_df(spark, rows):
    from supplyplan.schemas import ORDER_LINES

    full = [(i, o, d, s, "Customer_1", q, 1.0, 0, "shipped", T0) for i, o, d, s, q in rows]
    return spark.createDataFrame(full, ORDER_LINES)


def test_daily_sales_count_each_line_once(spark, scratch):
    rows = [(1, 10, D1, "A", 2.0), (1, 10, D1, "A", 2.0), (2, 10, D1, "A", 3.0), (3, 11, D1, "A", 1.0), (4, 12, D2, "B", 5.0)]
    daily = {(r.Date, r.SkuId): r for r in daily_sales(lines_df(spark, rows)).collect()}
    a = daily[(D1, "A")]
    assert (a.SalesOrderQty, a.Lines, a.Orders) == (6.0, 3, 2)
    assert [(r.OrderLineId, r.Copies) for r in duplicate_order_lines(lines_df(spark, rows)).collect()] == [(1, 2)]
    store = DailySalesStore(spark, os.path.join(scratch, "daily"))
    store.merge(lines_df(spark, rows[:2]))
    store.merge(lines_df(spark, rows[1:]))
    assert sorted_rows(store.daily()) == sorted_rows(daily_sales(lines_df(spark, rows)))


def test_facts_csv_binds_by_name_and_fails_on_bad_dates(spark, scratch):
    path = os.path.join(scratch, "facts.csv")
    header = "Price,SkuId,Date,SalesOrderQty,ProductionQty,DeliveryQty,FactoryIssueQty,OnHandQty,UnitCost,Promotional_Flag"
    with open(path, "w") as f:
        f.write(header + "\n1.5,A,2024-01-01,0,1,2,3,4,5,1\n,B,2024-01-02,3,,,,,,0\n")
    rows = {r.SkuId: r for r in csv_io.read_facts_csv(spark, path).collect()}
    assert rows["A"].Price == 1.5 and rows["A"].Date == D1 and rows["A"].SalesOrderQty == 0.0
    assert rows["B"].Price is None and rows["B"].Promotional_Flag == 0
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write(header + "\n1.5,A,not-a-date,0,1,2,3,4,5,1\n")
    with pytest.raises(Exception):
        csv_io.read_facts_csv(spark, bad).collect()


def test_edges_csv_with_optional_columns_missing(spark, scratch):
    path = os.path.join(scratch, "edges.csv")
    with open(path, "w") as f:
        f.write("target,source\nS_1 ,P_1\n,P_2\n")
    rows = csv_io.read_edges_csv(spark, path).collect()
    assert [(r.source, r.target, r.type, r.cost, r.capacity) for r in rows] == [("P_1", "S_1 ", None, None, None), ("P_2", None, None, None, None)]


def test_wide_cells_are_read_strictly(spark):
    # Made-up cells that a lenient cast would read as numbers or dates.
    cells = ["5d", "inf", "nan", "1f", "", " 7.5 ", "1e2", "-3", None]
    rows = [("2024", "1"), ("2024-02", "1"), *((f" 2024-03-{k + 1:02} ", c) for k, c in enumerate(cells))]
    got = [(r.Date, r.Value) for r in wide.unpivot_measure(spark.createDataFrame(rows, "Day string, A string")).collect()]
    assert got == [(None, 1.0), (None, 1.0), *((dt.date(2024, 3, k + 1), v) for k, v in enumerate([0, 0, 0, 0, 0, 7.5, 100, -3, 0]))]


def test_unpivot_and_assemble(spark, scratch):
    sales = spark.createDataFrame(
        [("2024-01-01", "5", ""), ("2024-01-02", "NaN", "x1"), ("bad", "2", "3")], "When string, A string, B string"
    )
    long = {(r.Date, r.SkuId): r.Value for r in wide.unpivot_measure(sales).collect()}
    assert long[(D1, "A")] == 5.0 and long[(D1, "B")] == 0.0
    assert long[(dt.date(2024, 1, 2), "A")] == 0.0 and long[(dt.date(2024, 1, 2), "B")] == 0.0
    assert long[(None, "A")] == 2.0
    prod = spark.createDataFrame([(D1, "A", 4.0), (D1, "A", 6.0), (None, "B", 9.0)], "Date date, SkuId string, Value double")
    out = wide.assemble_facts(wide.unpivot_measure(sales), {"ProductionQty": prod}).collect()
    a_rows = sorted(r.ProductionQty for r in out if r.Date == D1 and r.SkuId == "A")
    assert a_rows == [4.0, 6.0]
    assert all(r.DeliveryQty == 0.0 for r in out)
    assert all(r.ProductionQty == 0.0 for r in out if r.Date is None)


def test_layout_choice_and_missing_sales(spark, scratch):
    unit = os.path.join(scratch, wide.WIDE_DIR)
    os.makedirs(unit)
    with pytest.raises(FileNotFoundError):
        wide.read_dataset(spark, scratch)
    with open(os.path.join(unit, wide.WIDE_FILES["SalesOrderQty"]), "w") as f:
        f.write("Day,SKU_1\n2024-01-01,3\n")
    ds = wide.read_dataset(spark, scratch)
    assert ds.data_mode == "wide" and ds.mappings is None
    assert [tuple(r) for r in ds.facts.collect()] == [(D1, "SKU_1", 3.0, 0.0, 0.0, 0.0)]


def test_fact_stream_survives_a_restart(spark, scratch):
    source, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    batches = [
        [raw_fact(D1, "A", 1.0, T0), raw_fact(D2, "A", 2.0, T0)],
        [raw_fact(D1, "A", 9.0, T0 + dt.timedelta(days=60))],
        [raw_fact(D2, "A", None, T0 + dt.timedelta(days=61)), raw_fact(D1, "B", 4.0, T0)],
    ]
    store = FactStore(spark, os.path.join(scratch, "store"))
    raw_df(spark, batches[0]).coalesce(1).write.mode("append").parquet(source)
    run_fact_stream(spark, source, store, ckpt)
    for b in batches[1:]:
        raw_df(spark, b).coalesce(1).write.mode("append").parquet(source)
    run_fact_stream(spark, source, store, ckpt)
    run_fact_stream(spark, source, store, ckpt)
    expected = resolve_facts(raw_df(spark, [r for b in batches for r in b]))
    assert sorted_rows(store.facts()) == sorted_rows(expected)


def test_sales_stream_counts_late_copies_once(spark, scratch):
    source, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    store = DailySalesStore(spark, os.path.join(scratch, "store"))
    first = [(1, 10, D1, "A", 2.0), (2, 10, D1, "A", 1.0)]
    second = [(1, 10, D1, "A", 2.0), (3, 11, D2, "A", 4.0)]
    lines_df(spark, first).coalesce(1).write.mode("append").parquet(source)
    run_sales_stream(spark, source, store, ckpt)
    lines_df(spark, second).coalesce(1).write.mode("append").parquet(source)
    run_sales_stream(spark, source, store, ckpt)
    assert sorted_rows(store.daily()) == sorted_rows(daily_sales(lines_df(spark, first + second)))


def test_two_streams_into_one_store_keep_each_others_rows(spark, scratch):
    facts, sales = FactStore(spark, os.path.join(scratch, "facts")), DailySalesStore(spark, os.path.join(scratch, "sales"))
    for k, sku in enumerate("AB"):
        source = os.path.join(scratch, f"in{k}")
        raw_df(spark, [raw_fact(D1, sku, 1.0, T0)]).write.parquet(f"{source}/facts")
        lines_df(spark, [(k, k, D1, sku, 2.0)]).write.parquet(f"{source}/lines")
        for _ in range(2):
            run_fact_stream(spark, f"{source}/facts", facts, os.path.join(scratch, f"facts-ckpt{k}"))
            run_sales_stream(spark, f"{source}/lines", sales, os.path.join(scratch, f"sales-ckpt{k}"))
    assert sorted(r.SkuId for r in facts.facts().collect()) == ["A", "B"]
    assert sorted(r.SkuId for r in sales.daily().collect()) == ["A", "B"]


def test_merges_at_the_same_time_keep_all_rows(spark, scratch):
    skus = [f"SKU_{k}" for k in range(6)]

    def load(sku):  # every merge through a store object of its own, all into the same month
        DailySalesStore(spark, scratch).merge(lines_df(spark, [(int(sku[4:]), 1, D1, sku, 2.0)]))

    with ThreadPoolExecutor(len(skus)) as pool:
        list(pool.map(load, skus))
    assert sorted(r.SkuId for r in DailySalesStore(spark, scratch).daily().collect()) == skus


def test_repeated_loads_leave_no_more_to_read(spark, scratch):
    store = DatePartitionedStore(spark, scratch, "Date", RAW_FACTS, latest_versions, keep_hours=0)
    rows = raw_df(spark, [raw_fact(D1, "A", 1.0, T0), raw_fact(D2, "B", 2.0, T0)])
    store.merge(rows)
    files = len(store.derived().inputFiles())
    for _ in range(4):
        store.merge(rows)
    assert store.derived().count() == 2 and len(store.derived().inputFiles()) == files
    assert len(os.listdir(os.path.join(scratch, "rows"))) <= 2  # replaced folders are removed


def test_an_interrupted_merge_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    store = DailySalesStore(spark, scratch)
    store.merge(lines_df(spark, [(1, 10, D1, "A", 2.0)]))
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(DatePartitionedStore, "_publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        store.merge(lines_df(spark, [(2, 10, D1, "A", 3.0)]))
    assert [r.SalesOrderQty for r in store.daily().collect()] == [2.0]
    store.merge(lines_df(spark, [(2, 10, D1, "A", 3.0)]))
    assert [r.SalesOrderQty for r in store.daily().collect()] == [5.0]


def test_undated_rows_fail_the_merge(spark, scratch):
    with pytest.raises(Exception, match="has no Date"):
        FactStore(spark, os.path.join(scratch, "facts")).merge(raw_df(spark, [raw_fact(None, "A", 1.0, T0)]))


def test_wide_facts_leave_out_unreadable_dates(spark, scratch):
    unit = os.path.join(scratch, wide.WIDE_DIR)
    os.makedirs(unit)
    with open(os.path.join(unit, wide.WIDE_FILES["SalesOrderQty"]), "w") as f:
        f.write("Day,SKU_1\n2024-01-01,3\nsoon,4\n")
    assert [tuple(r) for r in wide.read_dataset(spark, scratch).facts.collect()] == [(D1, "SKU_1", 3.0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("bad", [{"Date": "2024"}, {"Date": "not-a-date"}, {"Price": "5d"}])
def test_an_unreadable_cell_fails_even_a_count(spark, scratch, bad):
    from supplyplan.schemas import FACTS
    from supplyplan.sources.csv_io import read_facts_csv

    cells = {n: "1" for n in FACTS.fieldNames()} | {"Date": "2024-01-01"}
    path = os.path.join(scratch, "facts.csv")
    with open(path, "w") as f:
        f.write(",".join(cells) + "\n" + ",".join(cells.values()) + "\n")
    assert read_facts_csv(spark, path).count() == 1
    with open(path, "a") as f:
        f.write(",".join((cells | bad).values()) + "\n")
    with pytest.raises(Exception, match="cannot read"):
        read_facts_csv(spark, path).count()


def test_csv_results_keep_ids_as_written(spark, scratch):
    from supplyplan.sources.results import read_result, write_table

    rows = [("00012", 1.5), (" A ", None)]
    write_table(spark.createDataFrame(rows, "SkuId string, Qty double"), scratch, "t", "csv")
    assert sorted(map(tuple, read_result(spark, scratch, "t", "csv").collect())) == sorted(rows)


def test_costs_in_the_decision_log_are_plain_decimals(spark):
    from pyspark.sql import functions as F

    from supplyplan.plans.reports import _plain_number

    costs = {21.59 + 23.82 + 9.41: "54.82", 0.0005: "0.0005", 12345678.25: "12345678.25", 150.0: "150.0"}
    rows = spark.createDataFrame([(c,) for c in costs], "c double").select("c", _plain_number(F.col("c")))
    assert dict(map(tuple, rows.collect())) == costs


def write_sales(scratch, text):
    unit = os.path.join(scratch, wide.WIDE_DIR)
    os.makedirs(unit, exist_ok=True)
    path = os.path.join(unit, wide.WIDE_FILES["SalesOrderQty"])
    with open(path, "w") as f:
        f.write(text)
    return path


def test_a_wide_file_may_have_a_great_many_columns(spark, scratch):
    n = 25_000
    path = write_sales(scratch, ",".join(["Day", *(f"SKU_{k}" for k in range(n))]) + "\n2024-01-01" + "".join(f",{k}" for k in range(n)) + "\n")
    rows = wide.unpivot_measure(wide.read_wide_measure(spark, path)).collect()
    assert sorted((r.SkuId, r.Value) for r in rows) == sorted((f"SKU_{k}", float(k)) for k in range(n))
    assert {r.Date for r in rows} == {D1}


def test_measures_of_a_wide_dataset_meet_on_quoted_names_and_short_lines(spark, scratch):
    path = write_sales(scratch, 'Day,"A,1",B,C\n2024-01-01,"5",,7\n"2024-01-02",1,"2,5"\n')
    with open(os.path.join(os.path.dirname(path), wide.WIDE_FILES["ProductionQty"]), "w") as f:
        f.write('Day,C,"A,1"\n2024-01-01,3,4\n')
    rows = wide.read_dataset(spark, scratch).facts.select("Date", "SkuId", "SalesOrderQty", "ProductionQty").collect()
    d2 = dt.date(2024, 1, 2)
    first = {(D1, "A,1", 5.0, 4.0), (D1, "B", 0.0, 0.0), (D1, "C", 7.0, 3.0)}
    assert set(map(tuple, rows)) == first | {(d2, "A,1", 1.0, 0.0), (d2, "B", 0.0, 0.0), (d2, "C", 0.0, 0.0)} and len(rows) == 6
