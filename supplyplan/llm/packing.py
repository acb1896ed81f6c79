"""Batches of similar length: bucket boundaries with the least padding, and token-budget batches inside them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import frees_tables, stored


@dataclass(frozen=True)
class PackingConfig:
    """Sequences have at most ``max_length`` tokens, a batch ``batch_tokens`` with its padding."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 1 << 17
    shard_rows: int = 100_000


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths that minimise the padding of all sequences, by dynamic programming.

    ``lengths`` are distinct and ascending. A boundary is always a length that
    occurs, so the search is exact.
    """
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(lengths * counts)])
    best = np.full(len(number), np.iinfo(np.int64).max // 4)
    best[0], choices = 0, []
    for _ in range(min(buckets, len(lengths))):
        start, cost = np.zeros(len(number), np.int64), best.copy()
        for j in range(1, len(number)):
            options = best[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            start[j] = options.argmin()
            cost[j] = options[start[j]]
        best = cost
        choices.append(start)
    ends, j = [], len(lengths)
    for start in reversed(choices):
        if j:
            ends.append(int(lengths[j - 1]))
            j = start[j]
    return ends[::-1]


@frees_tables
def pack_documents(docs: DataFrame, length: Column | None = None, config: PackingConfig | None = None) -> DataFrame:
    """Assign every document (doc_id, text) to batches of sequences of similar length.

    ``length`` is a document's number of tokens; by default its UTF-8 bytes and
    an end mark, exact for byte-level models. A longer document is cut into
    sequences of ``max_length`` and a rest. Returns one row per sequence:
    ``doc_id``, ``start`` (first token), ``n_tokens``, ``bucket_length`` (the
    length its batch is padded to) and ``batch``, numbered from 0 in its bucket.
    Only the last batch of a bucket may hold fewer rows than fit.

    Null and empty texts are sequences of one end mark. Repeated rows and rows
    without a doc_id are packed like others. Other columns are ignored. An
    empty table gives an empty result.
    """
    config = config or PackingConfig()
    size = F.coalesce(F.octet_length("text") + 1 if length is None else length, F.lit(1)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long"), size.alias("size"))
    last = F.floor((F.greatest(F.col("size"), F.lit(1)) - 1) / config.max_length)
    parts = sized.select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part"))
    start = F.col("part") * config.max_length
    parts = stored(parts.select("doc_id", start.alias("start"), F.least(F.col("size") - start, F.lit(config.max_length)).alias("n_tokens")), "sequences")

    histogram = parts.groupBy("n_tokens").agg(F.count("*").alias("n")).toPandas().sort_values("n_tokens")
    ends = bucket_boundaries(histogram["n_tokens"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), config.buckets)
    bucket = F.coalesce(*(F.when(F.col("n_tokens") <= e, F.lit(e)) for e in ends), F.lit(config.max_length)).cast("long")
    shards = 1 + int(histogram["n"].sum()) // config.shard_rows
    order = F.xxhash64("doc_id", "start")
    placed = parts.select("*", bucket.alias("bucket_length"), F.pmod(order, F.lit(shards)).alias("shard"), order.alias("turn"))

    # A sequence's position in its bucket: the sequences of earlier shards, then its place in its own.
    held = placed.groupBy("bucket_length", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("bucket_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("bucket_length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("bucket_length", "shard").orderBy("turn", "doc_id", "start")
    position = F.col("before") + F.col("place") - 1
    rows = F.greatest(F.floor(F.lit(config.batch_tokens) / F.col("bucket_length")), F.lit(1))
    return (
        placed.withColumn("place", F.row_number().over(own))
        .join(held, ["bucket_length", "shard"])
        .select("doc_id", "start", "n_tokens", "bucket_length", F.floor(position / rows).alias("batch"))
    )
