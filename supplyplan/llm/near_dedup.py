"""Near-duplicate documents: MinHash candidates, links confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.components import components
from supplyplan.llm.rows import keyed
from supplyplan.llm.storage import frees_tables, stored
from supplyplan.llm.words import combine, mix, shingle_sets, text_slices


@dataclass(frozen=True)
class NearDedupConfig:
    """Two texts are linked when ``100 * intersection >= percent * union`` of their shingle sets.

    With 32 bands of 4 bins, a pair at a similarity of 0.75 shares no bucket
    with a probability of about 5 in a million. All texts of a bucket that are
    not linked yet are compared, in blocks of about ``small_bucket`` texts.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    small_bucket: int = 512


_SKETCH = "doc_id long, n_shingles long, set_id binary, buckets array<long>, marks array<long>"

#: A mark is four bits of a bin's value. Each bit has a long of its own for every 64 bins.
_MARK_BITS, _WORD = 4, 64


def _bins(config: NearDedupConfig) -> int:
    n = config.bands * config.rows
    if n & (n - 1) or n < _WORD:
        raise ValueError(f"bands * rows must be a power of two, {_WORD} or more")
    return n


def _signature(shingles: np.ndarray, bins: int, donors: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each bin under one permutation.

    Empty bins copy the first filled bin in a random order of their own
    (optimal densification), so small sets keep unbiased signatures.
    """
    of = (shingles >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(of, prepend=-1))
    filled, out = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    filled[of[first]] = True
    out[of[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = donors[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return out


def _sketches(config: NearDedupConfig):
    bins = _bins(config)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = np.random.default_rng(11).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)
        for batch in text_slices(batches):
            sizes, ids, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text"), config.shingle_words):
                sizes.append(len(shingles))
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    signatures.append(_signature(mix_sorted(shingles), bins, donors))
            grid = np.array(signatures, np.uint64).reshape(-1, config.bands, config.rows)
            band = np.broadcast_to(np.arange(config.bands, dtype=np.uint64), grid.shape[:2])
            keys = combine([*(grid[:, :, k].ravel() for k in range(config.rows)), band.ravel()]).view(np.int64)
            ends = np.cumsum([config.bands * (n > 0) for n in sizes])
            buckets = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(keys))
            values, places = mix(grid.reshape(-1, 1, _WORD)), np.arange(_WORD, dtype=np.uint64)
            bits = (values >> np.arange(_MARK_BITS, dtype=np.uint64)[:, None] & np.uint64(1)) << places
            packed = np.bitwise_or.reduce(bits, axis=2).ravel().view(np.int64)
            marks = pa.ListArray.from_arrays(pa.array([0, *(ends // config.bands * (bins // _WORD * _MARK_BITS))], pa.int32()), pa.array(packed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), buckets, marks],
                ["doc_id", "n_shingles", "set_id", "buckets", "marks"],
            )

    return run


def mix_sorted(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes under the permutation that assigns them to bins, in ascending order."""
    return np.sort(mix(shingles ^ np.uint64(0x9E3779B97F4A7C15)))


def _full_sets(config: NearDedupConfig):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), config.shingle_words)]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists], ["node", "shingles"])

    return run


def _linked(percent: int) -> Column:
    """Whether the full shingle sets ``sa`` and ``sb`` are similar enough."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return 100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)


def _near_sizes(percent: int) -> Column:
    """Whether the set sizes ``na`` and ``nb`` leave room for a link."""
    return 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(b, "b").join(a, "a").where(_linked(percent)).select("a", "b")


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose set sizes alone do not rule a link out."""
    return pairs.where(_near_sizes(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(config: NearDedupConfig) -> Column:
    """Whether the marks ``ma`` and ``mb`` of two nodes leave room for a link.

    Marks of linked sets agree in a known share of bins; pairs more than five
    standard deviations below it are ruled out.
    """
    bins = _bins(config)
    share = config.percent / 100
    share += (1 - share) / 2**_MARK_BITS
    least = bins * share - 5 * math.sqrt(bins * share * (1 - share))
    differing = []
    for k in range(0, bins // _WORD * _MARK_BITS, _MARK_BITS):
        planes = [F.get("ma", F.lit(k + bit)).bitwiseXOR(F.get("mb", F.lit(k + bit))) for bit in range(_MARK_BITS)]
        differing.append(F.bit_count(reduce(Column.bitwiseOR, planes)))
    return bins - reduce(lambda a, b: a + b, differing) >= least


def _across(members: DataFrame, leaders: DataFrame, sets: DataFrame, config: NearDedupConfig) -> DataFrame:
    """All links between nodes that share a bucket but no component.

    One node of such a pair lies outside the bucket's largest component, so
    only these outsiders are compared with the bucket's nodes. Both sides are
    dealt to a grid of blocks, which bounds the work under one key. They take
    their shingle sets along, so that a set travels once per block and only
    links come out. Sizes and marks rule most pairs out before their sets are
    compared. A pair is compared in the first bucket it shares: none of its
    buckets is left out, since a bucket with nodes of one component only would
    have joined the pair.
    """
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("width"), F.count("*").alias("roots"))
    blocks = F.ceil(F.col("width") / config.small_bucket).cast("int")
    members = stored(members.join(largest.where("roots > 1").select("bucket", "main", blocks.alias("blocks")), "bucket"), "open-buckets")
    known = stored(leaders.join(members.select("node").distinct(), "node").join(sets, "node"), "open-nodes")
    members = members.join(known, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        carried = {"node": "", "n_shingles": "n", "root": "r", "marks": "m", "buckets": "k", "shingles": "s"}
        columns = [F.col(c).alias(prefix + name) for c, prefix in carried.items()]
        return rows.select("bucket", F.col("block").alias(own), every.alias(other), (F.col("root") != F.col("main")).alias(f"o{name}"), *columns)

    one = side(members.where("root <> main"), "a", "row", "column")
    two = side(members, "b", "column", "row")
    once = (F.col("ra") != F.col("rb")) & (~F.col("ob") | (F.col("a") < F.col("b")))
    first = F.array_min(F.array_intersect("ka", "kb")) == F.col("bucket")
    alike = _near_sizes(config.percent) & _alike(config) & first & _linked(config.percent)
    return one.join(two, ["bucket", "row", "column"]).where(once & alike).select("a", "b")


def _links(leaders: DataFrame, members: DataFrame, sets: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Component links between nodes that share buckets.

    A star of pairs joins each bucket's smallest node to the others. Where a
    bucket's nodes are then still in several components, they are compared
    across them in full. Pairs inside a component are never made, so a group of
    linked texts costs pairs in proportion to its size.
    """
    hub = F.col("hub")
    star = members.where(F.col("node") > hub["node"])
    star = star.select(hub["node"].alias("a"), hub["n_shingles"].alias("na"), F.col("node").alias("b"), F.col("n_shingles").alias("nb"))
    roots = components(_confirmed(_possible(star, config.percent), sets, config.percent))
    own = roots.select(F.col("a").alias("node"), F.col("b").alias("root"))
    placed = members.select("bucket", "node").join(own, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return components(roots.unionByName(_across(placed, leaders, sets, config)))


@frees_tables
def near_duplicates(docs: DataFrame, config: NearDedupConfig | None = None) -> DataFrame:
    """Group documents (doc_id, text) whose word-shingle sets are similar.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links, its own included) and ``kept``
    (doc_id = component_id). Texts with equal sets collapse to one node before
    any pairing, whatever their number.

    A null, empty or blank text has no shingles and stays alone. Rows that
    repeat a doc_id each get a row, placed by their own text. A row without a doc_id is kept and takes no part in grouping. Other
    columns are ignored. An empty table gives an empty result.
    """
    config = config or NearDedupConfig()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    sketches = stored(docs.mapInArrow(_sketches(config), _SKETCH), "sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = named.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    leaders = named.join(
        nodes.select(F.col("set_id").alias("leader_set"), "node"),
        (F.col("doc_id") == F.col("node")) & (F.col("set_id") == F.col("leader_set")),
    )
    leaders = stored(leaders.select("node", "n_shingles", "buckets", "marks"), "leaders")
    members = leaders.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("hub"), F.count("*").alias("width"))
    members = stored(members.join(hubs.where("width > 1").drop("width"), "bucket"), "buckets")
    wanted = members.select("node").distinct()
    texts = docs.join(wanted, docs.doc_id == wanted.node).select("node", "text")
    sets = stored(texts.mapInArrow(_full_sets(config), "node long, shingles array<long>"), "shingles")
    roots = _links(leaders, members, sets, config)
    placed = nodes.join(roots.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
    placed = placed.select("set_id", F.coalesce("root", "node").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(placed, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, config: NearDedupConfig | None = None) -> DataFrame:
    """The documents without the near duplicates, columns unchanged: exactly one row of each group stays.

    It is one with the group's smallest doc_id. Rows that repeat or lack a
    doc_id are grouped by their own text like all others.
    """
    rows = keyed(docs, "doc_id", "text")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), config)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    named = rows.select("row_key", F.col("row.doc_id").alias("doc_id")).distinct().join(groups, "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = named.groupBy("component_id").agg(first).select("first.row_key")
    return rows.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select("row.*")
