"""Exact removal of long strings that occur more than once in a corpus, by a distributed suffix merge.

Sorting every suffix of the corpus would move many times its size. Instead each
window of ``min_bytes`` bytes is assigned to an *anchor* inside it, a position
chosen by content alone, so equal windows have equal anchors at equal offsets:

1. Anchors whose surrounding string is unique in the corpus are dropped. Where
   all windows of an anchor recur with their whole context, counting context
   hashes settles them, and one context stands for all its copies.
2. The suffixes at the remaining anchors are exchanged as front-coded sorted
   runs and merged in a loser tree. The common prefixes of neighbours, with the
   bytes before each anchor, tell exactly which windows recur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.front_coding import front_code, merge_runs
from supplyplan.llm.storage import frees_tables, stored
from supplyplan.llm.words import mix, text_slices


@dataclass(frozen=True)
class RepeatedTextConfig:
    """``min_bytes``: length of a repeated string. The other two bound a task's memory, never the result.

    ``merge_rows`` is about how many suffixes one merge task takes. An anchor
    string with more than ``crowd`` different contexts is settled by counting
    its windows one by one, which spreads it over all tasks.
    """

    min_bytes: int = 400
    merge_rows: int = 50_000
    crowd: int = 20_000

    @property
    def reach(self) -> int:
        """Number of positions from a window's start among which its anchor is chosen."""
        return max(1, self.min_bytes * 3 // 4)


_GRAM = 8
_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_INTERVALS = "doc long, version long, low int, high int"


class _Hashes:
    """Hashes of any substring of a byte array, from running sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, _BASE, np.uint64)
        inverse = np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
        power[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * np.cumprod(power, dtype=np.uint64)[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each value and the ``width - 1`` after it."""
    padded = np.full(-(-(len(values) + width) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text starts; null texts are empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    first = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), first


def _anchors(config: RepeatedTextConfig):
    width, reach = config.min_bytes, config.reach

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            data, first = _bytes_of(batch.column("text"))
            size = np.diff(first)
            if not (size >= width).any():
                continue
            grams = np.concatenate([data, np.zeros(_GRAM, np.uint8)]).astype(np.uint64)
            for step in (1, 2, 4):
                grams = grams[:-step] | (grams[step:] << np.uint64(8 * step))
            places = np.arange(len(data), dtype=np.uint64)
            ranked = (mix(grams[: len(data)]) & ~np.uint64(0xFFFFFFFF)) | places
            anchor = (_smallest_ahead(ranked, reach) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            left = np.repeat(first[1:], size) - np.arange(len(data))
            starts = np.flatnonzero(left >= width)
            own = anchor[starts]
            cuts = np.flatnonzero((np.diff(own) != 0) | (np.diff(starts) != 1))
            low, high = starts[np.concatenate([[0], cuts + 1])], starts[np.concatenate([cuts, [len(starts) - 1]])]
            at, hashes = anchor[low], _Hashes(data)
            row = np.searchsorted(first, low, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array(hashes.of(at, at + width - reach + 1).view(np.int64)),
                    pa.array(hashes.of(low, high + width).view(np.int64) ^ (at - low)),
                    *(pa.array(x - first[row], pa.int32()) for x in (at, low, high)),
                ],
                ["doc", "version", "core", "context", "at", "low", "high"],
            )

    return run


_RUN = "bucket int, run long, place int, shared int, tail binary, before binary, copies long, doc long, version long, at int, low int, high int"


def _sorted_runs(config: RepeatedTextConfig, buckets: int):
    """The suffixes at open anchors, sorted and front-coded per merge bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for run_id, batch in enumerate(text_slices(batches), first_id):
            held: dict[int, list[tuple]] = {}
            for text, doc, version, spots in zip(*(batch.column(c).to_pylist() for c in ("text", "doc", "version", "spots")), strict=True):
                data = text.encode()
                for s in spots:
                    suffix = data[s["at"] : s["high"] + config.min_bytes]
                    held.setdefault(s["core"] % buckets, []).append(
                        (suffix, data[s["low"] : s["at"]], s["copies"], doc, version, s["at"], s["low"], s["high"])
                    )
            for bucket, rows in held.items():
                rows.sort(key=lambda r: r[0])
                shared, tails = front_code([r[0] for r in rows])
                columns = [[bucket] * len(rows), [run_id] * len(rows), range(len(rows)), shared, tails, *list(zip(*rows, strict=True))[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RUN_TYPES, strict=True)], _RUN_NAMES)

    return run


_RUN_NAMES = [part.split()[0] for part in _RUN.split(", ")]
_RUN_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in _RUN.split(", ")]


def _merged(config: RepeatedTextConfig):
    """The window starts of one bucket that recur, found in the merged order of its suffixes."""
    width, reach = config.min_bytes, config.reach

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")]).combine_chunks()
        ids = table["run"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
        shared, tails = table["shared"].to_pylist(), table["tail"].to_pylist()
        taken = list(cuts[:-1])
        order, common = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        runs = [(shared[a:b], tails[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        for k, (source, prefix, _) in enumerate(merge_runs(runs)):
            order[k], common[k] = taken[source], prefix
            taken[source] += 1
        table = table.take(pa.array(order))
        at, low, high, copies = (table[c].to_numpy() for c in ("at", "low", "high", "copies"))
        before = np.zeros((len(at), reach), np.uint8)
        for k, b in enumerate(table["before"].to_pylist()):
            before[k, : len(b)] = np.frombuffer(b, np.uint8)[::-1]
        left, found = np.zeros(len(at), np.uint64), np.zeros((len(at), reach + 1), bool)
        for offset in range(reach):
            if offset:
                left = left * np.uint64(_BASE) + _BYTE[before[:, offset - 1]]
            live = np.flatnonzero((at - high <= offset) & (offset <= at - low))
            if len(live):
                group = np.cumsum(common < width - offset)[live].astype(np.uint64)
                _, member, count = np.unique(mix(left[live] + group * _BYTE[0]), return_inverse=True, return_counts=True)
                found[live, offset] = count[member] > 1
        found[copies > 1] = False
        edges = np.diff(found.astype(np.int8), axis=1, prepend=0)
        (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return pa.table(
            {
                "doc": table["doc"].take(pa.array(row)),
                "version": table["version"].take(pa.array(row)),
                "low": pa.array(at[row] - far + 1, pa.int32()),
                "high": pa.array(at[row] - near, pa.int32()),
            }
        )

    return run


def _window_hashes(config: RepeatedTextConfig):
    """Every single window of crowded anchors, for counting."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=_SLICE_BYTES):
            data, first = _bytes_of(batch.column("text"))
            hashes = _Hashes(data)
            for k, spots in enumerate(batch.column("spots").to_pylist()):
                starts = np.concatenate([np.arange(s["low"], s["high"] + 1) for s in spots])
                window = hashes.of(starts + first[k], starts + first[k] + config.min_bytes)
                same = [pa.array(np.full(len(starts), batch.column(c)[k].as_py()), pa.int64()) for c in ("doc", "version")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(starts, pa.int32()), pa.array(window.view(np.int64))], ["doc", "version", "start", "window"]
                )

    return run


def _with_text(docs: DataFrame, spots: DataFrame) -> DataFrame:
    spot = F.struct("core", "copies", "at", "low", "high")
    return docs.join(spots.groupBy("doc", "version").agg(F.collect_list(spot).alias("spots")), ["doc", "version"])


@frees_tables
def _shared_anchors(docs: DataFrame, config: RepeatedTextConfig) -> DataFrame:
    """The anchors whose own string occurs at another anchor too."""
    anchors = docs.mapInArrow(_anchors(config), "doc long, version long, core long, context long, at int, low int, high int")
    anchors = stored(anchors, "anchors")
    cores = stored(anchors.groupBy("core").agg(F.count("*").alias("uses")).where("uses > 1").select("core"), "shared-cores")
    return anchors.join(cores, "core")


@frees_tables
def _repeated_starts(docs: DataFrame, config: RepeatedTextConfig) -> DataFrame:
    """Per text, the intervals of window starts (low, high) whose ``min_bytes`` bytes also start elsewhere."""
    anchors = _shared_anchors(docs, config)
    contexts = anchors.groupBy("core", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "version", "at", "low", "high")).alias("sample")
    )
    contexts = stored(contexts.select("core", "context", "copies", "sample.*"), "contexts")
    whole = anchors.join(contexts.where("copies > 1").select("core", "context"), ["core", "context"])
    per_core = contexts.groupBy("core").agg(F.count("*").alias("variants"), F.min("copies").alias("least"))
    spots = stored(contexts.join(per_core.where("variants > 1 and least = 1"), "core"), "open-anchors")
    crowded = F.col("variants") > config.crowd
    buckets = 1 + spots.count() // config.merge_rows
    merged = (
        _with_text(docs, spots.where(~crowded))
        .mapInArrow(_sorted_runs(config, buckets), _RUN)
        .groupBy("bucket")
        .applyInArrow(_merged(config), _INTERVALS)
    )
    found = whole.select("doc", "version", "low", "high").unionByName(merged)
    if not spots.where(crowded).isEmpty():
        windows = stored(
            _with_text(docs, spots.where(crowded)).mapInArrow(
                _window_hashes(config), "doc long, version long, start int, window long"
            ),
            "windows",
        )
        again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        single = windows.join(again, "window").select("doc", "version", F.col("start").alias("low"), F.col("start").alias("high"))
        found = found.unionByName(single)
    return found.groupBy("doc", "version").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _kept_bytes(data: bytes, spans: list[dict], width: int) -> tuple[bytes, int]:
    """The bytes that no repeated window covers, and the number of removed runs."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [s["low"] for s in spans], 1)
    np.add.at(edges, [s["high"] + width for s in spans], -1)
    gone = np.cumsum(edges)[:-1] > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def _cut(docs: DataFrame, config: RepeatedTextConfig, make: Callable, schema: str) -> DataFrame:
    """Apply ``make`` to each document's row, original bytes, kept bytes and number of removed runs."""
    keyed = docs.withColumns(
        {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), "version": F.xxhash64("text")}
    )
    narrow = keyed.select("doc", "version", "text")
    spans = _repeated_starts(narrow, config)
    width = config.min_bytes

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                rows.append((data, *(_kept_bytes(data, found, width) if found else (data, 0))))
            yield make(batch, rows)

    return keyed.join(spans, ["doc", "version"], "left").drop("doc", "version").mapInArrow(run, schema)


def repeated_text_report(docs: DataFrame, config: RepeatedTextConfig | None = None) -> DataFrame:
    """What removing repeated strings does to each document (doc_id, text).

    A byte goes if some string of ``min_bytes`` UTF-8 bytes covers it that also
    starts anywhere else, in the same text or another; all occurrences go, and
    matches never cross texts. One row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` of the
    remaining bytes, and ``text``, what remains without partial characters.

    Null texts count as empty. Repeated rows repeat each other's text, so both
    lose it. Rows without a doc_id take part like others. Other columns are
    ignored. An empty table gives an empty result.
    """
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]

    def make(batch: pa.RecordBatch, rows: list[tuple[bytes, bytes, int]]) -> pa.RecordBatch:
        counts = [[len(d) for d, _, _ in rows], [len(d) - len(k) for d, k, _ in rows], [n for _, _, n in rows]]
        digests = pa.array([hashlib.sha256(k).hexdigest() for _, k, _ in rows], pa.string())
        texts = pa.array([k.decode("utf-8", "ignore") for _, k, _ in rows], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), digests, texts], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return _cut(docs.select(F.col("doc_id").cast("long"), "text"), config or RepeatedTextConfig(), make, schema)


def drop_repeated_text(docs: DataFrame, config: RepeatedTextConfig | None = None) -> DataFrame:
    """The documents (doc_id, text, n_chars and any others) without their repeated strings.

    Characters of which only a part remains go as well. ``n_chars`` follows the
    new text. A document that loses all its text is dropped; one that had none
    stays as it was.
    """
    kept = _cut(
        docs.select("doc_id", "text"),
        config or RepeatedTextConfig(),
        lambda batch, rows: pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text"),
                pa.array([k.decode("utf-8", "ignore") if n else None for _, k, n in rows], pa.string()),
                pa.array([n > 0 for _, _, n in rows]),
            ],
            ["doc_id", "text", "new_text", "cut"],
        ),
        "doc_id long, text string, new_text string, cut boolean",
    )
    key = F.xxhash64(F.col("doc_id").cast("long"), "text", F.col("doc_id").isNull()).alias("key")
    changed = kept.where("cut").select(key, "new_text").distinct()
    joined = docs.select(key, F.struct(*docs.columns).alias("row")).join(changed, "key", "left").where("new_text is null or new_text <> ''")
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("new_text").cast(docs.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("new_text").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")
