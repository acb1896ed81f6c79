"""Order bursts, customer counts and low-stock alerts on made-up rows that arrive in any order, against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from supplyplan.operators.customers import CustomerOrderStore, customer_orders, customer_retention, customers_between, daily_customer_sketches, order_bursts
from supplyplan.schemas import ORDER_LINES, RAW_FACTS
from supplyplan.streaming.alerts import LOG_SCHEMA, current_alerts, start_low_stock_alerts
from supplyplan.streaming.upserts import run_sales_stream

D0, T0 = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


def line(i, order, on, customer, qty=1.0, sku="A"):
    return (i, order, day(on), sku, customer, qty, 1.0, 0, "open", T0)


def plain_bursts(lines):
    found = {}
    for customer in {x[4] for x in lines} - {None}:
        own = sorted({x for x in lines if x[4] == customer}, key=lambda x: x[2])
        groups = [[own[0]]]
        for x in own[1:]:
            if (x[2] - groups[-1][-1][2]).days > 7:
                groups.append([])
            groups[-1].append(x)
        for g in groups:
            found[customer, g[0][2]] = (g[-1][2], len({x[1] for x in g}), sum(x[5] for x in g))
    return found


def as_dict(bursts):
    return {(r.CustomerId, r.FirstDate): (r.LastDate, r.Orders, r.Units) for r in bursts.collect()}


def test_bursts_are_the_same_in_any_order_of_arrival_and_after_a_restart(spark, scratch):
    rng = random.Random(3)
    lines = [line(i, i // 3, 5 * (i // 3) % 157 + (i % 9 == 0), rng.choice(["a", "b", None]), float(i)) for i in range(150)]
    lines += lines[:30]
    rng.shuffle(lines)
    expected = plain_bursts(lines)
    assert as_dict(order_bursts(customer_orders(spark.createDataFrame(lines, ORDER_LINES)))) == expected
    store = CustomerOrderStore(spark, f"{scratch}/orders")
    for part in (lines[:60], lines[60:100], lines[100:]):
        spark.createDataFrame(part, ORDER_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_sales_stream(spark, f"{scratch}/in", store, f"{scratch}/progress")
    assert as_dict(order_bursts(store.orders())) == expected


def test_a_late_order_joins_two_bursts(spark):
    lines = [line(1, 1, 0, "a"), line(2, 2, 14, "a")]
    assert len(plain_bursts(lines)) == order_bursts(customer_orders(spark.createDataFrame(lines, ORDER_LINES))).count() == 2
    joined = order_bursts(customer_orders(spark.createDataFrame([*lines, line(3, 3, 7, "a")], ORDER_LINES))).collect()
    assert [(r.FirstDate, r.LastDate, r.Orders) for r in joined] == [(day(0), day(14), 3)]


def test_customers_won_and_lost_equal_exact_sets(spark):
    rng = random.Random(2)
    lines = [line(i, i, rng.randrange(300), rng.choice([None, *(f"c{k}" for k in range(60))]), sku=rng.choice("AAB")) for i in range(900)]
    lines = [x for x in lines if x[3] == "A" or x[2].month not in (4, 5, 6)]  # B sells nothing for a quarter
    sketches = daily_customer_sketches(spark.createDataFrame(lines, ORDER_LINES))

    def bought(sku, test):
        return {x[4] for x in lines if x[3] == sku and test(x[2])} - {None}

    got = {(r.SkuId, r.Quarter): (r.Customers, r.Won, r.Lost) for r in customer_retention(sketches).collect()}
    expected = {}
    for sku in "AB":
        before = set()
        for quarter in range(4):
            now = bought(sku, lambda d, q=quarter: (d.month - 1) // 3 == q)
            if now:
                expected[sku, dt.date(2024, 3 * quarter + 1, 1)] = (len(now), len(now - before), len(before - now))
            before = now
    assert got == expected
    spans = customers_between(sketches, F.col("Date") < day(40), (F.col("Date") >= day(30)) & (F.col("Date") < day(90)))
    for r in spans.collect():
        old, new = bought(r.SkuId, lambda d: d < day(40)), bought(r.SkuId, lambda d: day(30) <= d < day(90))
        assert (r.Customers, r.Won, r.Lost) == (len(new), len(new - old), len(old - new))


def plain_alerts(rows):
    latest, found = {}, set()
    for r in sorted(rows, key=lambda r: r[10]):
        latest[r[1], r[0]] = r
    for sku in {r[1] for r in rows}:
        own = [latest[k] for k in sorted(latest) if k[0] == sku and latest[k][2] is not None]
        run = []
        for k, r in enumerate([*own, None]):
            if r is not None and r[6] is None:
                continue
            if r is not None and k >= 13 and r[6] < sum(x[2] for x in own[k - 13 : k + 1]):
                run.append(r[0])
                continue
            if len(run) >= 3:
                found.add((sku, run[0], run[2], run[-1], len(run)))
            run = []
    return found


def test_alerts_follow_late_corrections_and_survive_restarts(spark, scratch):
    rng, rows = random.Random(7), []
    for k in range(2 * 120):
        for version in range(1 + (k % 5 == 0)):
            sales = None if rng.random() < 0.05 else float(rng.randrange(10))
            stock = None if rng.random() < 0.1 else float(rng.choice([20, 60, 90]))
            rows.append((day(k // 2), "AB"[k % 2], sales, 0.0, 0.0, 0.0, stock, 1.0, 1.0, 0, T0 + dt.timedelta(hours=rng.randrange(500) + 600 * version)))
    rows.sort(key=lambda r: r[10])
    for part in (rows[:90], rows[90:200], rows[200:] + rows[:20]):
        spark.createDataFrame(part, RAW_FACTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_low_stock_alerts(spark, f"{scratch}/in", f"{scratch}/log", f"{scratch}/progress").awaitTermination()
        arrived = [tuple(r) for r in spark.read.parquet(f"{scratch}/in").collect()]
        assert {tuple(r) for r in current_alerts(spark, f"{scratch}/log").collect()} == plain_alerts(arrived)
    changes = {r.Change for r in spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log").collect()}
    assert changes == {"raised", "changed", "withdrawn"}
