"""Forecasts for new SKUs and the production calendar, against plain Python on small made-up data."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyplan.config import ForecastConfig
from supplyplan.operators import analogues
from supplyplan.operators.production import due_batches, production_calendar

D0 = dt.date(2026, 1, 1)
CFG = ForecastConfig(validation_rows=5, test_rows=5, min_train_rows=40)


def day(n):
    return D0 + dt.timedelta(days=n)


def walk(a, b, band=7):
    """Least sum of absolute differences over all walks, cell by cell."""
    cost = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(len(b)):
            if abs(i - j) <= band:
                before = [cost[c] for c in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if c in cost]
                cost[i, j] = abs(a[i] - b[j]) + min(before)
    return cost[len(a) - 1, len(b) - 1]


@pytest.mark.parametrize("block", [2000, 5])
def test_new_skus_follow_their_nearest_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(analogues, "BLOCK", block)
    rng, series = random.Random(5), {}
    for k in range(18):
        size = rng.choice([1, 10, 300])
        series[f"old_{k:02}"] = [size * rng.choice([0, 1, 2, 5]) for _ in range(rng.choice([50, 70, 90]))]
    series["old_00"][:45] = [0] * 45
    series |= {f"new_{k}": [rng.choice([0, 1, 4]) for _ in range(rng.choice([1, 12, 30, 44]))] for k in range(6)}
    series["new_0"] = [0, 0, 0]
    rows = [(s, day(2 * i), float(v)) for s, y in series.items() for i, v in enumerate(y)]
    rng.shuffle(rows)
    facts = spark.createDataFrame(rows, "SkuId string, Date date, SalesOrderQty double")
    similar = analogues.similar_skus(facts, CFG)
    got = {(r.SkuId, r.Date): r.ForecastQty for r in analogues.new_sku_forecast(facts, similar).collect()}
    expected = {}
    for sku, y in series.items():
        n = len(y)
        if n >= CFG.required_rows:
            continue
        mean = sum(y) / n
        own = [v / (mean or 1) for v in y]
        fit = {s: [v / (sum(o[:n]) / n) for v in o] for s, o in series.items() if len(o) >= max(n + 30, CFG.required_rows) and sum(o[:n]) > 0}
        best = sorted((round(walk(own, o[:n]), 6), s) for s, o in fit.items())[:5]
        for h in range(30 if best else 0):
            expected[sku, day(2 * (n - 1) + h + 1)] = mean * sum(fit[s][n + h] for _, s in best) / len(best)
    assert got == {k: pytest.approx(v) for k, v in expected.items()} and len({s for s, _ in got}) == 6


def test_comparisons_beyond_the_limit_are_dropped_and_the_others_exact():
    rng = np.random.default_rng(3)
    a, others = rng.random(40), rng.random((40, 300)) * rng.choice([1, 5], 300)
    exact = analogues.warped_distances(a, others)
    limit = np.sort(exact)[20]
    some = analogues.warped_distances(a, others, limit=limit)
    near = exact <= limit
    assert (some[near] == exact[near]).all() and (some[~near] > limit).all() and np.isinf(some).sum() > 100


def test_calendar_equals_working_day_by_day(spark):
    rng = random.Random(1)
    plan = [(f"SKU_{k}", rng.choice(["P_1", "P_2"]), rng.choice([0.1, 3.0, 12.5]), rng.choice([7.0, 30.0])) for k in range(12)]
    plan += [("no plant", None, 5.0, 9.0), ("no demand", "P_1", 0.0, 0.0), ("no shifts", "P_3", 1.0, 20.0)]
    stock = {s: float(rng.randrange(60)) for s, *_ in plan[::2]}
    shifts = [(p, day(n), rng.choice([None, 0.0, 20.0, 60.0])) for p in ("P_1", "P_2") for n in range(30) for _ in range(2) if n % 7 < 6]
    schedule = spark.createDataFrame(plan, "SkuId string, PlantId string, DailyDemand double, OptimalBatchSize_EOQ double")
    batches = due_batches(schedule, spark.createDataFrame(list(stock.items()), "SkuId string, Stock double"), F.lit(D0), F.lit(30))
    got = production_calendar(batches, spark.createDataFrame(shifts, "PlantId string, Date date, Capacity double")).collect()

    expected = set()
    for plant in ("P_1", "P_2", "P_3"):
        todo = []
        for sku, _, demand, size in (x for x in plan if x[1] == plant and x[2] > 0):
            made = 0
            for k in range(1, 31):
                while round(k * demand, 6) > round(stock.get(sku, 0) + made * size, 6):
                    made += 1
                    todo.append((day(k - 1), sku, made, size))
        capacity, units = [sum(c or 0 for p, d, c in shifts if p == plant and d <= day(n)) for n in range(30)], 0
        for due, sku, batch, size in sorted(todo):
            units += size
            done = next((day(n) for n in range(30) if capacity[n] >= units), None)
            expected.add((plant, sku, batch, size, due, done, done and max(0, (done - due).days)))
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) and any(r.FinishDate is None for r in got) and any(r.DaysLate for r in got)
