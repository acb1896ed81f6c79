"""Demand levels against every possible cut, and forecasts that add up against a plain least-squares solution."""

import datetime as dt
import random

import numpy as np
import pytest

from supplyplan.operators.hierarchy import coherent_forecast, compare_levels, every_day, hierarchy_totals, memberships
from supplyplan.operators.levels import demand_level_shifts, level_changes

D0 = dt.date(2024, 1, 1)


def every_cut(n, least):
    """All lists of period starts with at least ``least`` rows each."""
    if n < 2 * least:
        return [[0]]
    return [[0]] + [[*cut, k] for k in range(least, n - least + 1) for cut in every_cut(k, least)]


def test_periods_are_the_cheapest_of_all_cuts():
    rng = random.Random(4)
    for case in range(60):
        n = rng.randrange(1, 14)
        y = np.array([rng.choice([0, 1, 2]) + (9 if case % 3 and k > n // 2 else 0) for k in range(n)], float)
        noise = (np.diff(y) ** 2).mean() / 2 if n > 1 else 0

        def price(cut):
            parts = np.split(y, cut[1:])
            return (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * noise * np.log(n) * len(parts), 9), len(parts), cut[1:])

        best = min(every_cut(n, 2), key=price) if n >= 4 else [0]
        for factor in (1, 0.001, 7e5):
            assert level_changes(y * factor, 2) == best


def test_planted_level_changes_are_found(spark):
    rng = random.Random(1)
    means = [20] * 100 + [35] * 80 + [10] * 60
    rows = [("A", D0 + dt.timedelta(days=2 * k), m + rng.gauss(0, 2)) for k, m in enumerate(means)]
    rows += [("flat", D0 + dt.timedelta(days=k), 5.0) for k in range(200)] + [("short", D0 + dt.timedelta(days=k), 90.0 * (k > 30)) for k in range(59)]
    rng.shuffle(rows)
    found = demand_level_shifts(spark.createDataFrame(rows, "SkuId string, Date date, SalesOrderQty double")).collect()
    assert [(r.Period, r.Rows, r.FirstDate) for r in sorted(found, key=lambda r: r.Period) if r.SkuId == "A"] == [
        (1, 100, D0), (2, 80, D0 + dt.timedelta(days=200)), (3, 60, D0 + dt.timedelta(days=360))
    ]
    assert {(r.SkuId, r.Period, r.Rows, r.MeanDemand) for r in found if r.SkuId == "flat"} == {("flat", 1, 200, 5.0)}
    assert [r.Rows for r in found if r.SkuId == "short"] == [59]


def test_forecasts_add_up_with_the_least_change(spark):
    rng = random.Random(8)
    skus = [f"SKU_{k}" for k in range(9)]
    mapping = [(s, rng.choice(["P_1", "P_2", None]), None, rng.choice([" g1", "G1", "g2", None, ""])) for s in skus[:7]] + [(skus[7], "P_1", None, "g1")] * 2
    mappings = spark.createDataFrame(mapping, "SkuId string, PlantId string, StorageLocationId string, ProductGroup string")
    daily = every_day(spark.createDataFrame([(s, D0 + dt.timedelta(days=k % 3), float(k)) for k, s in enumerate(skus)], "SkuId string, Date date, SalesOrderQty double"))
    assert daily.count() == 27
    members = memberships(daily.select("SkuId").distinct(), mappings)
    actual = hierarchy_totals(daily, members, "SalesOrderQty")
    series = [(r.key, r.Level, r.Name, r.Date) for r in actual.collect()]
    base = {(key, day): rng.uniform(0, 50) for key, _, _, day in series}
    frame = spark.createDataFrame([(*k, v) for k, v in base.items()], "key string, Date date, BaseQty double")
    result = compare_levels(actual, frame, coherent_forecast(frame, members))
    got = {(r.Level, r.Name, r.Date): (r.BaseQty, r.ForecastQty) for r in result.forecast.collect()}

    upper = {s: [("plant", p), ("group", (g or "").strip().upper() or None), ("total", None)] for s, p, _, g in mapping[:7]}
    names = sorted({(level, name) for _, level, name, _ in series}, key=str)
    sums = np.array([[float((level, name) == ("sku", s) or (level, name) in upper.get(s, [("plant", None), ("group", None), ("total", None)])) for s in skus] for level, name in names])
    for day in {d for *_, d in series}:
        keys = {(level, name): key for key, level, name, _ in series}
        wanted = np.array([base[keys[n], day] for n in names])
        expected = sums @ np.linalg.lstsq(sums, wanted, rcond=None)[0]
        assert [got[(*n, day)] for n in names] == [pytest.approx(pair) for pair in zip(wanted, expected, strict=True)]
    assert {r.Level for r in result.accuracy.collect()} == {"sku", "plant", "group", "total"}
