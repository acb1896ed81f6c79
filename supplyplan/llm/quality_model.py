"""A quality classifier people can read: an additive model of feature tables and pairwise tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.signals import with_counts
from supplyplan.llm.storage import frees_tables, stored

#: Features of a text, from its counts.
FEATURES = {
    "words": "log1p(n_words)",
    "word_length": "word_chars / n",
    "symbols": "n_symbols / n",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n",
    "upper": "n_upper / greatest(n_upper + n_lower, 1)",
    "digits": "n_digits / n",
    "marks": "n_marks / n",
    "stops": "n_stops / n",
    "distinct_words": "n_distinct_words / n",
}


@dataclass(frozen=True)
class QualityModelConfig:
    """``max_training_rows`` bounds the labelled rows the model is fitted on; every text is scored."""

    max_training_rows: int = 50_000
    bins: int = 32
    rounds: int = 150
    pairs: int = 6
    pair_rounds: int = 60
    learning_rate: float = 0.1
    ridge: float = 5.0
    threshold: float = 0.3


@dataclass
class AdditiveModel:
    """``cuts[f]`` are the bin edges of feature f; the score adds one entry of each table to ``base``."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, f], "right") for f, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins, total = self.binned(x), np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (a, b), table in self.pair_tables.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a small tree over the ordered bins of one feature."""
    out = np.full(len(g), g.sum() / (h.sum() + ridge))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = left_g**2 / (left_h + ridge) + right_g**2 / (right_h + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
            out[:cut], out[cut:] = (_shallow_tree(g[s], h[s], ridge, depth - 1) for s in (slice(cut), slice(cut, None)))
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best split of a two-feature table into four corners: its gain and the value per cell."""
    a, b = (np.cumsum(np.cumsum(t, axis=0), axis=1) for t in (g, h))

    def corners(t: np.ndarray) -> list[np.ndarray]:
        inner, down, right, total = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1], t[-1, -1]
        return [inner, down - inner, right - inner, total - down - right + inner]

    gs, hs = corners(a), corners(b)
    gain = sum(x**2 / (np.maximum(y, 0) + ridge) for x, y in zip(gs, hs, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [x[i, j] / (max(y[i, j], 0) + ridge) for x, y in zip(gs, hs, strict=True)]
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), out


def fit_additive_model(x: np.ndarray, y: np.ndarray, config: QualityModelConfig) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, then the most useful feature pairs on what is left.

    Every tree only adds to its feature's lookup table, so the fitted model is
    the tables. With labels of one kind or none, the score is constant.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    steps = np.linspace(0, 1, config.bins + 1)[1:-1]
    columns = x.T if len(x) else np.zeros((len(FEATURES), 1))
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.unique(np.quantile(c, steps)) for c in columns])
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    if len(np.unique(y)) < 2:
        return model
    bins, total = model.binned(x), np.full(len(y), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(config.rounds):
        for f, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, f], weights, len(table)) for weights in pull())
            step = config.learning_rate * _shallow_tree(g, h, config.ridge)
            table += step
            total += step[bins[:, f]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = bins[:, a] * shape[1] + bins[:, b]
        g, h = (np.bincount(cell, weights, shape[0] * shape[1]).reshape(shape) for weights in pull())
        return _quadrants(g, h, config.ridge)

    wide = [f for f, table in enumerate(model.tables) if len(table) > 1]
    ranked = sorted(combinations(wide, 2), key=lambda p: -grid(*p)[0])
    model.pair_tables = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[: config.pairs]}
    for _ in range(config.pair_rounds):
        for (a, b), table in model.pair_tables.items():
            step = config.learning_rate * grid(a, b)[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


@frees_tables
def quality_scores(docs: DataFrame, labels: DataFrame, config: QualityModelConfig | None = None) -> DataFrame:
    """Score how likely each document (doc_id, text) is of good quality, learning from ``labels`` (doc_id, quality).

    One document in five, chosen by the CRC-32 of its doc_id as text, is held
    out: its label is never read. Only the text itself feeds the score. Returns
    one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored like texts without words. Labels that are
    null, or lack a document, are ignored; without usable labels every score is
    0.5. Rows without a doc_id are scored and never learned from. Other columns
    are ignored. An empty table gives an empty result.
    """
    config = config or QualityModelConfig()
    counts = with_counts(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"]).withColumn("n", F.greatest("n_words", F.lit(1)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    table = counts.select("doc_id", held_out.alias("held_out"), *(F.expr(e).cast("double").alias(c) for c, e in FEATURES.items()))
    table = stored(table, "text-features")
    known = table.where("not held_out").join(labels.where("quality is not null").select(F.col("doc_id").cast("long"), "quality"), "doc_id")
    known = stored(known.select(*FEATURES, "quality", F.xxhash64("doc_id").alias("draw")), "labelled-features")
    share = min(1.0, config.max_training_rows / max(1, known.count()))
    sample = known.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).toPandas()
    sample = sample.sort_values(["draw", *FEATURES])
    model = fit_additive_model(sample[list(FEATURES)].to_numpy(float), (sample["quality"] > 0).to_numpy(float), config)

    @F.pandas_udf("double")
    def score(features: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(features.to_numpy(float)))

    scored = table.select("doc_id", "held_out", score(F.struct(*FEATURES)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= config.threshold).cast("int"))
