"""Exact quantiles with linear interpolation, computed without gathering the column.

Spark's exact ``percentile`` merges every distinct value into one task. Here an
approximate quantile (rank error at most ``n / accuracy``) first brackets each
target order statistic; only the distinct values inside the bracket, with their
counts, are then ranked exactly. The bracket is checked against exact counts
and widened to the full range if the check ever fails, so the answer is exact
in every case while the data reaching a single task stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, probs, accuracy: int = 10000) -> DataFrame:
    """One row per probability: ``prob_id``, ``prob`` and ``value``.

    ``value`` is the quantile with linear interpolation between order
    statistics (the NumPy/pandas default) over the non-null values of
    ``column``; null when there are none.
    """
    probs = [float(p) for p in probs]
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError(f"probabilities must lie in [0, 1]: {probs}")
    spark = df.sparkSession
    delta = 3.0 / accuracy
    xs = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))

    edges = []
    for p in probs:
        edges += [max(0.0, p - delta), min(1.0, p + delta)]
    stats = xs.agg(
        F.count("*").alias("n"),
        F.percentile_approx("x", edges, accuracy).alias("approx"),
        F.min("x").alias("lo_all"),
        F.max("x").alias("hi_all"),
    )
    prob_rows = spark.createDataFrame([(i, p) for i, p in enumerate(probs)], "prob_id int, prob double")
    pos = F.col("prob") * (F.col("n") - 1)
    bounds = (
        F.broadcast(prob_rows)
        .crossJoin(stats)
        .where(F.col("n") > 0)
        .select(
            "prob_id",
            "prob",
            "lo_all",
            "hi_all",
            F.floor(pos).cast("long").alias("i"),
            F.least(F.floor(pos).cast("long") + 1, F.col("n") - 1).alias("j"),
            (pos - F.floor(pos)).alias("frac"),
            F.element_at("approx", F.col("prob_id") * 2 + 1).alias("lo"),
            F.element_at("approx", F.col("prob_id") * 2 + 2).alias("hi"),
        )
    )
    # Exact counts below and up to the bracket, to verify it holds ranks i..j.
    checked = (
        xs.crossJoin(F.broadcast(bounds.select("prob_id", "lo", "hi")))
        .groupBy("prob_id")
        .agg(
            F.count_if(F.col("x") < F.col("lo")).alias("below"),
            F.count_if(F.col("x") <= F.col("hi")).alias("upto"),
        )
    )
    ok = (F.col("below") <= F.col("i")) & (F.col("upto") >= F.col("j") + 1)
    final_bounds = bounds.join(checked, "prob_id").select(
        "prob_id",
        "prob",
        "i",
        "j",
        "frac",
        F.when(ok, F.col("lo")).otherwise(F.col("lo_all")).alias("lo"),
        F.when(ok, F.col("hi")).otherwise(F.col("hi_all")).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    candidates = (
        xs.crossJoin(F.broadcast(final_bounds.select("prob_id", "lo", "hi")))
        .where((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        .groupBy("prob_id", "x")
        .agg(F.count("*").alias("cnt"))
    )
    w = Window.partitionBy("prob_id").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("cum", F.sum("cnt").over(w)).join(
        F.broadcast(final_bounds.select("prob_id", "i", "j", "below")), "prob_id"
    )
    picked = ranked.groupBy("prob_id").agg(
        F.min(F.when(F.col("below") + F.col("cum") > F.col("i"), F.col("x"))).alias("vi"),
        F.min(F.when(F.col("below") + F.col("cum") > F.col("j"), F.col("x"))).alias("vj"),
    )
    return (
        prob_rows.join(final_bounds.select("prob_id", "frac"), "prob_id", "left")
        .join(picked, "prob_id", "left")
        .select(
            "prob_id",
            "prob",
            (F.col("vi") + F.col("frac") * (F.col("vj") - F.col("vi"))).alias("value"),
        )
    )
