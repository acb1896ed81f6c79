"""Steady periods of demand, and the days on which a SKU's level changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PERIODS = "SkuId string, Period long, FirstDate date, LastDate date, Rows long, MeanDemand double"


def level_changes(y: np.ndarray, least_rows: int = 30) -> list[int]:
    """Where the periods of the cheapest cut of ``y`` start, the first one included.

    A cut costs the squared distances of the values from the mean of their
    period, plus ``2 V ln(n)`` for each period, where V is half the mean squared
    difference between neighbours. Every possible cut is considered: the best cut
    up to each row extends the best cut up to the start of its last period. Equal
    cuts go to fewer periods, then to the earlier first change.
    """
    n = len(y)
    noise = (np.diff(y) ** 2).mean() / 2 if n > 1 else 0.0
    if n < 2 * least_rows or noise == 0:
        return [0]
    y = (y - y.mean()) / np.sqrt(noise)  # in units of the noise, so that no factor moves a change
    total, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (y, y * y))
    cost, periods, first, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least_rows, n + 1):
        i = np.arange(end - least_rows + 1)
        inside = squares[end] - squares[i] - (total[end] - total[i]) ** 2 / (end - i)
        options = cost[i] + inside + 2 * np.log(n)
        tied = np.flatnonzero(options <= options.min() + 1e-9 * n)
        change = np.where(periods[tied] > 1, first[tied], tied)
        best = tied[np.lexsort((change, periods[tied]))[0]]
        cost[end], periods[end], start[end] = options[best], periods[best] + 1, best
        first[end] = first[best] if periods[best] > 1 else best
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def _periods(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("Date", ignore_index=True)
    starts = level_changes(rows["SalesOrderQty"].to_numpy(float))
    parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)], strict=True)]
    found = [(p["SkuId"].iloc[0], k, p["Date"].iloc[0], p["Date"].iloc[-1], len(p), p["SalesOrderQty"].mean()) for k, p in enumerate(parts, 1)]
    return pd.DataFrame(found, columns=["SkuId", "Period", "FirstDate", "LastDate", "Rows", "MeanDemand"])


def demand_level_shifts(facts: DataFrame) -> DataFrame:
    """Each SKU's history cut into periods of steady demand, of at least 30 rows each.

    A SKU has at most one row for each calendar day, which bounds its work in one task.
    """
    # The search costs CPU, not bytes: an explicit partition count keeps adaptive execution from merging the SKUs into few tasks.
    parts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return facts.select("SkuId", "Date", "SalesOrderQty").repartition(parts, "SkuId").groupBy("SkuId").applyInPandas(_periods, PERIODS)
