"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.storage import frees_tables, stored
from supplyplan.llm.words import mix, text_slices

UNKNOWN = "und"
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageConfig:
    """A language's filter holds the n-grams that occur there at ``least_rate`` or more of all its
    n-grams, and at no less than ``share`` of the rate of the language where they are most common."""

    gram_bytes: int = 4
    slots: int = 1 << 20
    probes: int = 3
    least_rate: float = 2e-6
    share: float = 0.25


def _grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams of all lower-cased texts, and which text each is from; digits and white space count as one space."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    encoded = [b" " + t.encode() + b" " for t in lowered]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    data = np.where((data < 97) | ((data > 122) & (data < 128)), np.uint8(32), data)
    owner = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(t) for t in encoded])
    blank = data == 32
    kept = ~(blank & np.concatenate([[False], blank[:-1]]) & np.concatenate([[False], owner[1:] == owner[:-1]]))
    data, owner = data[kept].astype(np.uint64), owner[kept]
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    grams = np.zeros(n, np.uint64)
    for k in range(size):
        grams = (grams << np.uint64(8)) | data[k : k + n]
    inside = owner[:n] == owner[size - 1 :]
    return grams[inside], owner[:n][inside]


def _gram_counts(size: int):
    """N-gram counts per language of a partition, summed before they leave the task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in text_slices(batches):
            codes = batch.column("lang").dictionary_encode()
            grams, owner = _grams(batch.column("text"), size)
            spoken = codes.indices.to_numpy()[owner]
            for k, lang in enumerate(codes.dictionary.to_pylist()):
                new, count = np.unique(grams[spoken == k], return_counts=True)
                old, before = held.get(lang, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                both, place = np.unique(np.concatenate([old, new]), return_inverse=True)
                held[lang] = both, np.bincount(place, np.concatenate([before, count]), len(both)).astype(np.int64)
        for lang, (grams, count) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(count)], ["lang", "gram", "n"]
            )

    return run


def _slots(grams: np.ndarray, config: LanguageConfig) -> Iterator[np.ndarray]:
    for k in range(config.probes):
        yield (mix(grams + np.uint64(k << 56)) % np.uint64(config.slots)).astype(np.int64)


@frees_tables
def _filter(known: DataFrame, config: LanguageConfig) -> tuple[list[str], np.ndarray]:
    """Language names, and per filter slot a bit mask of the languages (64 to a plane) with an n-gram there.

    The filter has a fixed size, whatever the number of documents.
    """
    counts = known.mapInArrow(_gram_counts(config.gram_bytes), "lang string, gram long, n long")
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    names = sorted(r.lang for r in totals.collect())
    masks = np.zeros((config.slots, -(-len(names) // 64) or 1), np.uint64)
    if not names:
        return names, masks
    rates = counts.join(totals, "lang").withColumn("rate", F.col("n") / F.col("total")).where(F.col("rate") >= config.least_rate)
    best = rates.groupBy("gram").agg(F.max("rate").alias("best"))
    members = rates.join(best, "gram").where(F.col("rate") >= config.share * F.col("best"))
    place = {name: k for k, name in enumerate(names)}

    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for slot in _slots(batch.column("gram").to_numpy().view(np.uint64), config):
                bit = (np.uint64(1) << (at % 64).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(at // 64), pa.array(bit)], ["slot", "plane", "mask"])

    bits = members.select("lang", "gram").mapInArrow(marks, "slot long, plane long, mask long")
    bits = bits.groupBy("slot", "plane").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks[bits["slot"].to_numpy(), bits["plane"].to_numpy()] = bits["mask"].to_numpy(np.int64).view(np.uint64)
    return names, masks


def _predict(names: list[str], masks, config: LanguageConfig):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = masks.value
        bit = [(k // 64, np.uint64(k % 64)) for k in range(len(names))]
        filled = np.array([((table[:, p] >> b) & np.uint64(1)).mean() for p, b in bit])
        false_rate = np.minimum(filled**config.probes, 0.99)
        for batch in text_slices(batches):
            texts = batch.column("text")
            grams, owner = _grams(texts, config.gram_bytes)
            found = None
            for slot in _slots(grams, config):
                found = table[slot] if found is None else found & table[slot]
            total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
            hits = np.stack([np.bincount(owner[(found[:, p] >> b) & np.uint64(1) > 0], minlength=len(texts)) for p, b in bit], axis=1)
            rate = np.clip((hits / total[:, None] - false_rate) / (1 - false_rate), 0, 1)
            best, lettered = rate.argmax(axis=1), pc.match_substring_regex(pc.fill_null(texts, ""), _LETTER).to_numpy(zero_copy_only=False)
            share = rate.max(axis=1) / np.maximum(rate.sum(axis=1), 1e-12)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], pa.string()),
                    pa.array(np.where(lettered, np.clip(share, 0, 1), 0.0)),
                ],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, config: LanguageConfig | None = None) -> DataFrame:
    """Predict the language of each document (doc_id, text), learning from the documents whose ``lang`` is known.

    One document in five, chosen by the CRC-32 of its doc_id as text, is held
    out of the learning. Each n-gram of a text looks up the mask of languages
    that use it; hits per language, less the filter's expected false ones,
    decide. Returns one row per input row: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (the winner's share of all languages' hits).

    Texts that are null or have no letter get ``und`` and a score of 0, and so
    does every text if no language is known. Ties go to the first language by
    name. Rows without a doc_id are predicted and never learned from. Other
    columns are ignored. An empty table gives an empty result.
    """
    config = config or LanguageConfig()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang", "text")
    known = docs.where("not held_out and doc_id is not null and lang is not null and text is not null").select("lang", "text")
    names, masks = _filter(known, config)
    unlabelled = docs.select("doc_id", "held_out", "text")
    if not names:
        return unlabelled.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(masks)
    return unlabelled.mapInArrow(_predict(names, shared, config), "doc_id long, held_out boolean, lang_pred string, score double")
