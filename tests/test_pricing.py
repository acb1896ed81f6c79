"""Discounts and promotion campaigns on small made-up orders, against plain Python."""

import datetime as dt
import random

from supplyplan.operators import pricing

FACTS = "SkuId string, Date date, Price double, Promotional_Flag int"
LINES = "OrderLineId long, SkuId string, OrderDate date, CustomerId string, Qty double, UnitPrice double, Status string"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_a_line_gets_the_latest_list_price_before_or_on_its_day(spark):
    rng = random.Random(1)
    prices = [(s, day(d), rng.choice([None, 0.0, 8.0, 10.0]), int(rng.random() < 0.3)) for s in "AB" for d in rng.sample(range(60), 15)]
    lines = [(i, rng.choice("ABC"), day(rng.randrange(-5, 70)), "c", 1.0, rng.choice([None, 7.0, 12.0]), "open") for i in range(300)]
    got = {r.OrderLineId: r for r in pricing.order_line_discounts(spark.createDataFrame(lines + lines[:40], LINES), spark.createDataFrame(prices, FACTS)).collect()}
    assert len(got) == 300
    for i, sku, on, _, _, paid, _ in lines:
        known = max(((d, p) for s, d, p, flag in prices if s == sku and d <= on and p is not None and not flag), default=(None, None))
        r = got[i]
        assert (r.PriceDate, r.ListPrice) == known
        assert r.DiscountPct == (None if paid is None or not known[1] else (known[1] - paid) / known[1] * 100)


def test_campaigns_against_the_time_before_them(spark):
    # Days 10 and 17 are one campaign, 25 starts the next; its time before meets the first one.
    facts = spark.createDataFrame([("A", day(d), 1.0, int(d in (10, 17, 25))) for d in range(40)], FACTS)
    sold = [(1, "old", 1.0, " open"), (2, "old", 2.0, "open"), (9, "old", 4.0, "shipped"), (10, "old", 8.0, "open"), (17, "new", 16.0, "open"),
            (18, "none", 32.0, "open"), (12, None, 64.0, "open"), (13, "gone", 128.0, " Cancelled "), (24, "old", 256.0, "open"), (25, "late", 512.0, "open")]
    lines = [(i, "A", day(d), c, q, 1.0, s) for i, (d, c, q, s) in enumerate(sold)]
    frame = spark.createDataFrame([*lines, lines[3]], LINES)
    result = pricing.promotion_effect(facts, frame)
    assert {tuple(r) for r in result.collect()} == {
        ("A", day(10), day(17), 88.0, 6.0, (88.0 - 6.0) / 6.0 * 100, 1),
        ("A", day(25), day(25), 512.0, 256.0, 100.0, 1),
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
