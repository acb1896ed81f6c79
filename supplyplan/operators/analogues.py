"""Forecasts for SKUs with a short history, from established SKUs whose demand began alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import ForecastConfig
from supplyplan.session import materialize

# Established SKUs per block; blocks of new SKUs are a hundredth of that.
NEIGHBOURS, BAND, DAYS, BLOCK = 5, 7, 30, 10_000


def warped_distances(a: np.ndarray, others: np.ndarray, band: int = BAND, limit: float = np.inf) -> np.ndarray:
    """Least sum of absolute differences over a walk through both series, from ``a`` to each column of ``others``.

    Steps go forward in one series or both, and the walk stays within ``band`` rows of the diagonal.
    Distances above ``limit`` may be given as infinite: such columns are dropped on the way.
    """
    n, width = others.shape
    distances, left = np.full(width, np.inf), np.arange(width)
    before = np.full((n + 1, width), np.inf)
    before[0] = 0
    for i in range(n):
        now = np.full((n + 1, len(left)), np.inf)
        for j in range(max(0, i - band), min(n, i + band + 1)):
            now[j + 1] = np.abs(others[j] - a[i]) + np.minimum(np.minimum(before[j], before[j + 1]), now[j])
        before = now
        if limit < np.inf and i % 4 == 3:
            near = before[max(0, i - band) + 1 : i + band + 2].min(axis=0) <= limit
            if near.mean() < 0.8:
                before, others, left = before[:, near], others[:, near], left[near]
                if not len(left):
                    return distances
    distances[left] = before[n]
    return distances


def _least_possible(a: np.ndarray, others: np.ndarray, band: int = BAND) -> np.ndarray:
    """A quick lower bound of the distances: how far each value lies outside all values of ``a`` it may be compared with."""
    near = [a[max(0, k - band) : k + band + 1] for k in range(len(a))]
    high, low = (np.array([f(v) for v in near])[:, None] for f in (np.max, np.min))
    return (np.maximum(others - high, 0) + np.maximum(low - others, 0)).sum(axis=0)


def _five_nearest(a: np.ndarray, begun: np.ndarray) -> list[tuple[float, int]]:
    """The least distances from ``a`` to columns of ``begun``, with the column; ties go to the first."""
    bound = _least_possible(a, begun)
    order, best, start, width, limit = np.argsort(bound, kind="stable"), [], 0, 64, np.inf
    while start < len(order):
        part = order[start : start + width]
        part = part[bound[part] <= limit]
        if not len(part):
            break  # none of the rest can be nearer
        distances = np.round(warped_distances(a, begun[:, part], limit=limit), 6)
        best = sorted([*best, *zip(distances, part, strict=True)])[:NEIGHBOURS]
        limit = best[-1][0] + 1e-6 if len(best) == NEIGHBOURS else np.inf
        start, width = start + width, 4096
    return best


def _nearest(new: pd.DataFrame, established: pd.DataFrame) -> pd.DataFrame:
    """The nearest established SKUs of each new one, within one block of each.

    New SKUs with equally many rows share one table of the established ones.
    """
    found = []
    if not established.empty:
        established = established.sort_values("SkuId", ignore_index=True)
        names, rows_each = established["SkuId"].to_numpy(), established["ys"].map(len).to_numpy()
        table = np.full((rows_each.max(), len(names)), np.nan)
        for k, y in enumerate(established["ys"]):
            table[: len(y), k] = y
        for n, same in new.groupby(new["ys"].map(len)):
            fit = np.flatnonzero(rows_each >= n + DAYS)
            fit = fit[table[:n, fit].sum(axis=0) > 0]
            if not len(fit):
                continue
            rows = table[: n + DAYS, fit]
            rows /= rows[:n].mean(axis=0)
            for sku, y in zip(same["SkuId"], same["ys"], strict=True):
                best = _five_nearest(np.asarray(y, float) / (np.mean(y) or 1.0), rows[:n])
                found += [(sku, float(np.mean(y)), names[fit[k]], float(d), rows[n:, k].tolist()) for d, k in best]
    return pd.DataFrame(found, columns=["SkuId", "Mean", "Neighbour", "Distance", "ahead"])


def similar_skus(facts: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """The five established SKUs whose demand began most like that of each SKU with too short a history.

    New SKUs are the queries, compared with all established ones in blocks of a
    fixed number of SKUs; a bound skips most of the costly comparisons without
    changing the result. Returns ``SkuId``, ``Mean`` (its mean quantity),
    ``Neighbour``, ``Distance``, ``Rank`` and ``ahead``, how the neighbour went on.
    """
    days = F.transform(F.sort_array(F.collect_list(F.struct("Date", F.col("SalesOrderQty").alias("y")))), lambda r: r["y"])
    series = materialize(facts.groupBy("SkuId").agg(days.alias("ys")))
    short = F.size("ys") < cfg.required_rows
    # No more of an established SKU's rows are looked at than these.
    begun = F.slice("ys", 1, cfg.required_rows - 1 + DAYS).alias("ys")
    new, established = series.where(short), series.where(~short).select("SkuId", begun)
    blocks = [1 + new.count() // max(1, BLOCK // 100), 1 + established.count() // BLOCK]
    place = [F.pmod(F.xxhash64("SkuId"), F.lit(b)).cast("int") for b in blocks]
    asked = new.select("SkuId", "ys", place[0].alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))).alias("e"))
    known = established.select("SkuId", "ys", place[1].alias("e"), F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))).alias("q"))
    schema = "SkuId string, Mean double, Neighbour string, Distance double, ahead array<double>"
    # Each block pair is a task of its own, however few bytes it holds.
    pairs = blocks[0] * blocks[1]
    asked, known = (side.repartition(pairs, "q", "e") for side in (asked, known))
    found = asked.groupBy("q", "e").cogroup(known.groupBy("q", "e")).applyInPandas(_nearest, schema)
    nearest = F.row_number().over(Window.partitionBy("SkuId").orderBy("Distance", "Neighbour"))
    return found.withColumn("Rank", nearest).where(F.col("Rank") <= NEIGHBOURS)


def new_sku_forecast(facts: DataFrame, similar: DataFrame) -> DataFrame:
    """Forecast of new SKUs for the days after their last one: their mean demand, moving as their neighbours' did."""
    last = facts.groupBy("SkuId").agg(F.max("Date").alias("_last"))
    ahead = similar.select("SkuId", "Mean", F.posexplode("ahead").alias("h", "share"))
    course = ahead.groupBy("SkuId", "Mean", "h").agg(F.avg("share").alias("share"))
    return course.join(last, "SkuId").select("SkuId", F.date_add("_last", F.col("h") + 1).alias("Date"), (F.col("Mean") * F.col("share")).alias("ForecastQty"))
