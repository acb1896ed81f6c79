"""Token ids of a corpus in grammar-compressed files with random access to every document, and token counts."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.encoding import text_encoder
from supplyplan.llm.words import text_slices


@dataclass(frozen=True)
class TokenFileConfig:
    """A shard's grammar covers about ``block_bytes`` of text, then the next one begins, to bound memory.

    A pair of symbols gets a rule if it occurs at least ``least_uses`` times. A
    rule takes 12 bytes and each use saves 4, so rarer pairs would save nothing.
    """

    end_id: int = 2
    block_bytes: int = 4 << 20
    least_uses: int = 4


HASH_FACTOR, HASH_BITS = np.uint32(0x9E3779B1), 20
NO_PAIR = 1 << HASH_BITS


#: A block: its documents, where each ends in ``symbols``, the rules' pairs, and how many ids each rule stands for.
BLOCK = (
    "shard int, block int, n_tokens long, first_rule int, doc_ids array<long>, ends array<int>, "
    "symbols binary, rules binary, rule_lengths binary"
)


def _pair_hashes(symbols: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A short hash of each given symbol and the next one; ``NO_PAIR`` at a document's last symbol."""
    left, right = symbols[at].view(np.uint32), symbols.take(at + 1, mode="clip").view(np.uint32)
    mixed = (left * HASH_FACTOR ^ right) * HASH_FACTOR >> np.uint32(32 - HASH_BITS)
    return np.where(last[at], NO_PAIR, mixed.astype(np.int64))


def build_grammar(ids: np.ndarray, ends: np.ndarray, least_uses: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair: replace frequent pairs of neighbours by new symbols until none is frequent.

    Pairs of like frequency are replaced in one pass, frequent ones first.
    No pair spans two documents. Returns the symbols, the documents' new ends,
    the pairs in the order of their symbols, and the first new symbol.

    Pairs are first counted by a short hash. Only those whose hash is frequent
    can be frequent themselves and are sorted for an exact count. A replacement
    changes only the hashes beside it.
    """
    symbols = ids.astype(np.int32)
    first = int(symbols.max(initial=0)) + 1
    last = np.zeros(len(symbols), bool)
    last[ends - 1] = True
    hashes = _pair_hashes(symbols, last, np.arange(len(symbols)))
    rules: list[np.ndarray] = []
    known, bound = first, len(symbols)
    totals = np.bincount(hashes, minlength=NO_PAIR + 1)
    while True:
        bound = min(bound, int(totals[:NO_PAIR].max()))
        if bound < least_uses:
            break
        enough = max(least_uses, bound // 2)
        likely = totals >= enough
        likely[NO_PAIR] = False
        inner = np.flatnonzero(likely[hashes])
        pairs = (symbols[inner].astype(np.int64) << 32) | symbols[inner + 1]
        kinds, uses = np.unique(pairs, return_counts=True)
        chosen = kinds[uses >= enough]
        bound = enough if len(chosen) else enough - 1
        if not len(chosen):
            continue
        at = np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)
        found = chosen[at] == pairs
        hit, at = inner[found], at[found]
        # Of overlapping hits, take every other one from the left.
        fresh = np.concatenate([[True], np.diff(hit) > 1])
        rank = np.arange(len(hit))
        free = (rank - np.maximum.accumulate(np.where(fresh, rank, 0))) % 2 == 0
        hit, at = hit[free], at[free]
        symbols[hit] = known + at
        last[hit] = last[hit + 1]
        kept = np.ones(len(symbols), bool)
        kept[hit + 1] = False
        np.subtract.at(totals, hashes[hit + 1], 1)
        symbols, last, hashes = symbols[kept], last[kept], hashes[kept]
        hit -= np.arange(len(hit))
        beside = np.concatenate([hit, hit[np.diff(hit, prepend=-1) > 1] - 1])
        np.subtract.at(totals, hashes[beside], 1)
        hashes[beside] = _pair_hashes(symbols, last, beside)
        np.add.at(totals, hashes[beside], 1)
        rules.append(chosen)
        known += len(chosen)
    return symbols.astype(np.int64), np.flatnonzero(last) + 1, np.concatenate([np.zeros(0, np.int64), *rules]), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol expands to; a rule only uses earlier ones."""
    lengths = np.ones(first + len(rules), np.int64)
    left, right = rules >> 32, rules & 0xFFFFFFFF
    done = 0
    while done < len(rules):
        ready = np.flatnonzero(np.maximum(left[done:], right[done:]) >= first + done)
        stop = done + int(ready[0]) if len(ready) else len(rules)
        lengths[first + done : first + stop] = lengths[left[done:stop]] + lengths[right[done:stop]]
        done = stop
    return lengths[first:]


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that a run of symbols stands for; any slice of a block's symbols can be expanded alone."""
    while (symbols >= first).any():
        wide = symbols >= first
        at = np.cumsum(1 + wide) - 1
        out = np.repeat(symbols, 1 + wide)
        pairs = rules[symbols[wide] - first]
        out[at[wide] - 1], out[at[wide]] = pairs >> 32, pairs & 0xFFFFFFFF
        symbols = out
    return symbols


def _encoder(definition, config: TokenFileConfig):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = text_encoder(definition.value), TaskContext.get().partitionId()
        end = np.array([config.end_id], "u4").tobytes()
        for number, batch in enumerate(text_slices(batches, limit=config.block_bytes)):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            coded = [ids + end for ids in encode(texts)]
            ends = np.cumsum([len(c) // 4 for c in coded])
            ids = np.frombuffer(b"".join(coded), "u4")
            symbols, symbol_ends, rules, first = build_grammar(ids, ends, config.least_uses)
            row = {
                "shard": shard, "block": number, "n_tokens": len(ids), "first_rule": first,
                "doc_ids": batch.column("doc_id").to_pylist(), "ends": symbol_ends.tolist(),
                "symbols": symbols.astype("<u4").tobytes(), "rules": rules.astype("<i8").tobytes(),
                "rule_lengths": rule_lengths(rules, first).astype("<u4").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=_BLOCK)

    return run


_BLOCK = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("first_rule", pa.int32()),
     ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
     ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary())]
)


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The number of tokens of every row (doc_id, text), its end mark included: ``doc_id`` and ``n_tokens``.

    Null texts count as empty. Repeated rows and rows without a doc_id are
    counted like others.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition.value)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            counts = [len(ids) // 4 + 1 for ids in encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, config: TokenFileConfig | None = None) -> None:
    """Encode whole texts (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``tokenizer_json`` is the tokenizer's definition, the content of its JSON
    file. Every document ends with ``end_id``. Null texts count as empty; rows
    without a doc_id come first, repeated rows stand side by side.
    """
    config = config or TokenFileConfig()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encoder(definition, config), BLOCK).write.parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["shard", "block", "doc_id", "offset", "n_tokens", "ids_crc32"]
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            symbols = np.frombuffer(block["symbols"], "<u4").astype(np.int64)
            rules = np.frombuffer(block["rules"], "<i8")
            lengths = np.concatenate([np.ones(block["first_rule"], np.int64), np.frombuffer(block["rule_lengths"], "<u4")])
            first = block["first_rule"]
            # Every rule is expanded once; the ids of a symbol are a slice of these.
            known = np.concatenate([np.arange(first), expand(np.arange(first, first + len(rules)), rules, first)]).astype("<u4")
            sizes = lengths[symbols]
            after = np.cumsum(sizes)
            places = np.repeat((np.cumsum(lengths) - lengths)[symbols] - after + sizes, sizes)
            ids = known[places + np.arange(len(places))]
            ends = after[np.array(block["ends"]) - 1]
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            same = [pa.array([block[c]] * len(ends), pa.int32()) for c in ("shard", "block")]
            columns = [*same, pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = earlier.select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shards"))
    own = F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    first = blocks.select("shard", "block", own.alias("blocks")).join(earlier, "shard")
    found = blocks.mapInArrow(_documents, "shard int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    start = F.col("shards") + F.col("blocks") + F.col("offset")
    return found.join(first, ["shard", "block"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, expanding only its own symbols; an unknown doc_id has none."""
    blocks = spark.read.schema(BLOCK).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    row = blocks.select("doc_ids", "ends", "symbols", "rules", "first_rule").first()
    if row is None:
        return []
    k = row.doc_ids.index(doc_id)
    start = row.ends[k - 1] if k else 0
    symbols = np.frombuffer(row.symbols, "<u4", row.ends[k] - start, 4 * start).astype(np.int64)
    return expand(symbols, np.frombuffer(row.rules, "<i8"), row.first_rule).tolist()
