"""Benchmark decontamination: overlaps of test items with training texts that tolerate changed words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.rows import keyed
from supplyplan.llm.storage import frees_tables, stored
from supplyplan.llm.words import combine, text_slices, word_hashes


@dataclass(frozen=True)
class DecontaminationConfig:
    """A mask is laid over consecutive words and compares those under a 1; the others may differ.

    The first two fit texts in which every third word or fewer were changed, the
    others add alignments with irregular changes.

    An item has leaked into a text if ``least_words`` of its words, or
    ``item_percent`` of a shorter item, match in one alignment, and no less than
    ``match_percent`` of the words between the first and the last match.
    """

    masks: tuple[str, ...] = ("11011011", "1110111", "111111", "11101101", "110110011", "1011001101")
    least_words: int = 13
    item_percent: int = 80
    match_percent: int = 60
    filter_words: int = 1 << 20


def _plain(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}*_-").lower()


def _seeds(words: np.ndarray, first: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: its number, the texts and word positions it fits at, and the hashes of the words it compares."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for number, mask in enumerate(masks):
        n = len(words) - len(mask) + 1
        if n > 0:
            hashes = combine([words[k : k + n] for k, c in enumerate(mask) if c == "1"]) + np.uint64(number)
            inside = np.flatnonzero(owner[:n] == owner[len(mask) - 1 :])
            yield number, owner[inside], inside - first[owner[inside]], hashes[inside]


def _item_seeds(config: DecontaminationConfig):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, first = word_hashes(batch.column("text"), _plain)
            for number, item, place, seed in _seeds(words, first, config.masks):
                columns = [batch.column("item_id").take(pa.array(item)), pa.array(np.diff(first)[item]), pa.array(place)]
                columns += [pa.array(np.full(len(item), number)), pa.array(seed.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_words", "item_place", "mask", "seed"])

    return run


def _text_seeds(config: DecontaminationConfig, shared):
    """The seeds of training texts that pass the filter of item seeds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in text_slices(batches):
            words, first = word_hashes(batch.column("text"), _plain)
            for _, text, place, seed in _seeds(words, first, config.masks):
                bits = table[(seed >> np.uint64(6)) % np.uint64(len(table))] >> (seed & np.uint64(63))
                hit = np.flatnonzero(bits & np.uint64(1))
                columns = [batch.column("doc_id").take(pa.array(text[hit])), pa.array(place[hit]), pa.array(seed[hit].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "seed"])

    return run


@frees_tables
def benchmark_overlaps(docs: DataFrame, items: DataFrame, config: DecontaminationConfig | None = None) -> DataFrame:
    """Find benchmark items (item_id, text) inside training documents (doc_id, text).

    Returns one row per document and leaked item, with the best alignment:
    ``doc_id``, ``item_id``, ``matched_words``, ``item_words``, ``first_word``
    and ``last_word`` (0-based word positions in the document).

    Words are compared without case and outer punctuation. Every text is
    searched whole; a filter of fixed size keeps most of its seeds from being
    shuffled, and the join that follows is exact, whatever the benchmark's size.

    Null and empty texts match nothing, nor do items shorter than the shortest
    mask. Rows without an id are ignored; repeated rows count once. Other
    columns are ignored. Empty tables give an empty result.
    """
    config = config or DecontaminationConfig()
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    seeds = items.mapInArrow(_item_seeds(config), "item_id long, item_words long, item_place long, mask long, seed long")
    seeds = stored(seeds.distinct(), "benchmark-seeds")
    slot = F.pmod(F.shiftrightunsigned("seed", 6), F.lit(config.filter_words))
    bits = seeds.groupBy(slot.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(config.filter_words, np.uint64)
    table[bits["slot"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    hits = texts.mapInArrow(_text_seeds(config, shared), "doc_id long, place long, seed long").join(seeds, "seed")
    offsets = F.array(*(F.array(*(F.lit(k) for k, c in enumerate(m) if c == "1")) for m in config.masks))
    found = hits.select(
        "doc_id", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("shift"),
        F.explode(F.transform(F.get(offsets, F.col("mask").cast("int")), lambda k: F.col("place") + k)).alias("word"),
    )
    aligned = found.groupBy("doc_id", "item_id", "item_words", "shift").agg(
        F.size(F.collect_set("word")).cast("long").alias("matched_words"), F.min("word").alias("first_word"), F.max("word").alias("last_word")
    )
    matched, span = F.col("matched_words"), F.col("last_word") - F.col("first_word") + 1
    enough = (matched >= config.least_words) | (100 * matched >= config.item_percent * F.col("item_words"))
    leaked = aligned.where(enough & (100 * matched >= config.match_percent * span))
    best = F.max(F.struct("matched_words", -F.col("first_word"), "item_words", "first_word", "last_word")).alias("best")
    return leaked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.matched_words", "best.item_words", "best.first_word", "best.last_word"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, config: DecontaminationConfig | None = None) -> DataFrame:
    """The documents in which no benchmark item leaked, columns unchanged; rows without a doc_id are searched too."""
    rows = keyed(docs, "doc_id", "text")
    overlaps = benchmark_overlaps(rows.select(F.col("row_key").alias("doc_id"), "row.text"), items, config)
    leaked = overlaps.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(leaked, "row_key", "left_anti").select("row.*")
