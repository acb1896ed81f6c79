"""Per-SKU random-forest forecaster on lag features, run as a grouped pandas job.

Spark ML fits one model per call, while this forecaster needs one small model
per SKU, so each SKU's history is handed to one Python worker by
``groupBy("SkuId").applyInPandas``. A SKU has at most one row per day, so every
group is small. The forest follows Breiman (2001): bootstrap samples, fully
grown regression trees with squared-error splits over both lag features, and
the mean of the trees. Forecasting is recursive: each prediction is floored
at 0 and fed back as the next lag.

This module is pickled by value into the grouped job, and the worker side
receives only plain numbers, so executors need no installed copy of the
package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.config import ForecastConfig

FOREST_OUTPUT = "SkuId string, Origin string, Date date, Step long, ForecastQty double"


class RandomForest:
    """Bootstrap forest of fully grown regression trees, grown level by level.

    All trees share one node table; nodes ``0 .. trees-1`` are the roots.
    Every level is split at once with segment operations: each feature keeps
    its samples sorted by ``(node, value)``, so a node is one contiguous
    segment, and the best cut of every node is found with one cumulative sum
    and a few ``reduceat`` calls per feature. A node is a leaf when it holds
    one sample, all its targets are equal, or no feature separates it.

    The split rule is the usual squared-error rule: maximise
    ``L^2 / n_L + R^2 / n_R`` over cuts between distinct feature values,
    the first feature winning ties and, within a feature, the lowest cut.
    """

    __slots__ = ("feature", "threshold", "left", "right", "value", "trees")

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        m = len(y)
        samples = np.concatenate([rng.integers(0, m, m) for _ in range(trees)])
        self.trees = trees
        self._grow(x[samples], y[samples], np.repeat(np.arange(trees), m))

    def _grow(self, x: np.ndarray, y: np.ndarray, node: np.ndarray) -> None:
        n_features = x.shape[1]
        feature = np.full(self.trees, -1)
        threshold = np.zeros(self.trees)
        left = np.full(self.trees, -1)
        right = np.full(self.trees, -1)
        value = np.zeros(self.trees)
        # Sample positions ordered by (node, feature value, position) per feature.
        orders = [np.lexsort((x[:, f], node)) for f in range(n_features)]
        while len(orders[0]):
            o0 = orders[0]
            seq = node[o0]
            n = len(o0)
            starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            counts = np.diff(np.r_[starts, n])
            seg_nodes = seq[starts]
            seg = np.repeat(np.arange(len(starts)), counts)
            y0 = y[o0]
            sums = np.add.reduceat(y0, starts)
            value[seg_nodes] = sums / counts
            can_split = (counts >= 2) & (np.minimum.reduceat(y0, starts) < np.maximum.reduceat(y0, starts))
            pos = np.arange(n) - starts[seg]
            left_n = (pos + 1).astype(np.float64)
            right_n = counts[seg] - left_n
            has_next = pos + 1 < counts[seg]
            best_score = np.full(len(starts), -np.inf)
            best_feature = np.full(len(starts), -1)
            best_cut = np.zeros(len(starts))
            for f in range(n_features):
                o = orders[f]
                xs = x[o, f]
                ys = y[o]
                csum = np.cumsum(ys)
                left_sum = csum - np.r_[0.0, csum][starts][seg]
                right_sum = sums[seg] - left_sum
                nxt = np.r_[xs[1:], np.inf]
                valid = has_next & (nxt > xs) & can_split[seg]
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = np.where(
                        valid, left_sum * left_sum / left_n + right_sum * right_sum / np.maximum(right_n, 1), -np.inf
                    )
                top = np.maximum.reduceat(score, starts)
                first = np.minimum.reduceat(np.where(valid & (score == top[seg]), np.arange(n), n), starts)
                better = (top > best_score) & (first < n)
                k = np.minimum(first, n - 2)
                cut = (xs[k] + xs[k + 1]) / 2.0
                cut = np.where(cut >= xs[k + 1], xs[k], cut)
                best_score = np.where(better, top, best_score)
                best_feature = np.where(better, f, best_feature)
                best_cut = np.where(better, cut, best_cut)
            split = best_feature >= 0
            n_split = int(split.sum())
            if n_split == 0:
                break
            split_nodes = seg_nodes[split]
            first_child = len(value)
            lid = first_child + 2 * np.arange(n_split)
            feature = np.r_[feature, np.full(2 * n_split, -1)]
            threshold = np.r_[threshold, np.zeros(2 * n_split)]
            left = np.r_[left, np.full(2 * n_split, -1)]
            right = np.r_[right, np.full(2 * n_split, -1)]
            value = np.r_[value, np.zeros(2 * n_split)]
            feature[split_nodes] = best_feature[split]
            threshold[split_nodes] = best_cut[split]
            left[split_nodes] = lid
            right[split_nodes] = lid + 1
            # Move every sample of a split node to its child; samples of leaves drop out.
            seg_child = np.full(len(starts), -1)
            seg_child[split] = lid
            seg_feature = np.where(split, best_feature, 0)
            child = seg_child[seg]
            goes_right = x[o0, seg_feature[seg]] > best_cut[seg]
            new_node = np.where(child >= 0, child + goes_right, -1)
            node[o0] = new_node
            for f in range(n_features):
                o = orders[f][node[orders[f]] >= 0]
                orders[f] = o[np.argsort(node[o], kind="stable")]
        self.feature = feature
        self.threshold = threshold
        self.left = left
        self.right = right
        self.value = value

    def leaves(self, row) -> np.ndarray:
        """Leaf value of every tree for one feature row."""
        at = np.arange(self.trees)
        row = np.asarray(row, dtype=np.float64)
        while True:
            inner = self.left[at] >= 0
            if not inner.any():
                return self.value[at]
            go_left = row[np.maximum(self.feature[at], 0)] <= self.threshold[at]
            at = np.where(inner, np.where(go_left, self.left[at], self.right[at]), at)

    def predict_one(self, row) -> float:
        return float(np.mean(self.leaves(row)))


def lag_examples(y: np.ndarray, season: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(y[i-1], y[i-season]) -> y[i]`` for every position with a full lag window."""
    if len(y) <= season:
        return np.empty((0, 2)), np.empty(0)
    x = np.column_stack([y[season - 1 : -1], y[: len(y) - season]])
    return x, y[season:]


def recursive_forecast(
    y: np.ndarray, horizon: int, season: int = 7, trees: int = 20, seed: int = 42, min_examples: int = 6
) -> np.ndarray:
    """Forecast ``horizon`` steps after the history ``y`` (oldest first).

    With fewer than ``min_examples`` training examples the forecast repeats
    the last value (0 for an empty history).
    """
    y = np.asarray(y, dtype=np.float64)
    if len(y) == 0:
        return np.zeros(horizon)
    x, target = lag_examples(y, season)
    if len(target) < min_examples:
        return np.full(horizon, y[-1])
    forest = RandomForest(x, target, trees, seed)
    window = list(y[-season:])
    out = np.empty(horizon)
    for h in range(horizon):
        p = max(0.0, forest.predict_one((window[-1], window[-season])))
        out[h] = p
        window.append(p)
    return out


def _forecast_group(params: tuple[int, int, int, int], origin: str):
    season, trees, seed, min_examples = params

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date", kind="stable")
        history = pdf.loc[~pdf["_target"], "y"].to_numpy(dtype=np.float64)
        targets = pdf.loc[pdf["_target"]]
        preds = recursive_forecast(history, len(targets), season, trees, seed, min_examples)
        return pd.DataFrame(
            {
                "SkuId": targets["SkuId"].to_numpy(),
                "Origin": origin,
                "Date": targets["Date"].to_numpy(),
                "Step": targets["Step"].to_numpy(dtype=np.int64),
                "ForecastQty": preds,
            }
        )

    return run


def forest_forecasts(
    positioned: DataFrame,
    cfg: ForecastConfig = ForecastConfig(),
    origin: str = "validation",
    skus: DataFrame | None = None,
) -> DataFrame:
    """Random-forest forecasts of one origin's rows, optionally only for ``skus``.

    Rows after the origin reach the worker with their value removed, so only
    their dates and steps are known to the model.
    """
    off = cfg.test_rows + cfg.validation_rows if origin == "validation" else cfg.test_rows
    horizon = cfg.validation_rows if origin == "validation" else cfg.test_rows
    rows = positioned.where(F.col("FromEnd") > off - horizon)
    if skus is not None:
        rows = rows.join(skus.select("SkuId"), "SkuId", "left_semi")
    target = F.col("FromEnd") <= off
    prepared = rows.select(
        "SkuId",
        "Date",
        "Step",
        F.when(~target, F.col("y")).alias("y"),
        target.alias("_target"),
    )
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    params = (cfg.season, cfg.forest_trees, cfg.forest_seed, cfg.forest_min_examples)
    # The fits cost CPU, not bytes: an explicit partition count keeps adaptive
    # execution from merging the small input into a few long-running tasks.
    parts = int(positioned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prepared.repartition(parts, "SkuId")
        .groupBy("SkuId")
        .applyInPandas(_forecast_group(params, origin), FOREST_OUTPUT)
    )
