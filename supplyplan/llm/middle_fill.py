"""Fill-in-the-middle examples: texts cut at line ends and put in a new order, for models that complete code or prose."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class MiddleConfig:
    """Percentages of texts to transform, and of those to write suffix first; ``seed`` varies the cuts."""

    seed: int = 7
    transformed: int = 100
    suffix_first: int = 50


_LOW, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)


def newline_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a newline, in 8 bytes at a time."""
    x = words ^ _NEWLINES
    return ~(((x & ~_HIGH) + ~_HIGH) | x) & _HIGH


def character_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that starts a UTF-8 character."""
    return (~words | (words << np.uint64(1))) & _HIGH


class MarkedBytes:
    """Counts marked bytes before a position, and finds the k-th marked byte, for many positions at once."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each byte position."""
        inside = (np.uint64(1) << (at % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[at // 8] + np.bitwise_count(self.marks[at // 8] & inside)

    def select(self, k: np.ndarray) -> np.ndarray:
        """Byte positions of the k-th marked bytes, counted from 1."""
        word = np.searchsorted(self.before, k) - 1
        marks, left = self.marks[word], k - self.before[word] - 1
        for turn in range(7):  # drop the lowest mark until the wanted one is lowest
            marks = np.where(left > turn, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + np.bitwise_count(lowest - np.uint64(1)) // 8


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four unsigned numbers per document, from the hash of its id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(ids: list[int | None], texts: pa.Array, config: MiddleConfig) -> tuple:
    """Number of lines, form, prefix and middle characters and output of every text."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    words = np.frombuffer(data + b"\0" * (-len(data) % 8), "<u8")
    lines, characters = MarkedBytes(newline_marks(words)), MarkedBytes(character_marks(words))

    first = lines.rank(start)
    ended = lines.rank(end) - first
    last = np.frombuffer(data or b"\n", np.uint8)[np.maximum(end - 1, 0)]
    n = ended + ((size > 0) & (last != 10))

    h = _draws(ids, config.seed)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)

    def after(units: np.ndarray) -> np.ndarray:
        found = (units > 0) & (units <= ended)
        at = np.where(units > 0, end, start)
        at[found] = lines.select((first + units)[found]) + 1
        return at

    left, right = after(cuts[:, 0]), after(cuts[:, 1])
    marked = np.zeros(len(texts), bool)
    for mark in MARKS:
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain = (size == 0) | marked | (h[:, 2] % 100 >= config.transformed)
    form = np.where(plain, PLAIN, np.where(h[:, 3] % 100 < config.suffix_first, SPM, PSM))
    at = characters.rank(left)
    outputs = []
    for kind, a, b, c, d in zip(form, start.tolist(), left.tolist(), right.tolist(), end.tolist(), strict=True):
        prefix, middle, suffix = b"<P>" + data[a:b], data[b:c], b"<S>" + data[c:d]
        outputs.append(data[a:d] if kind == PLAIN else (suffix + prefix if kind == SPM else prefix + suffix) + b"<M>" + middle)
    return (
        pa.array(n, pa.int64()),
        pa.array(form, pa.string()),
        pa.array(at - characters.rank(start), pa.int64(), mask=plain),
        pa.array(characters.rank(right) - at, pa.int64(), mask=plain),
        pa.array(outputs, pa.binary()).cast(pa.string()),
    )


def fill_in_middle(docs: DataFrame, config: MiddleConfig | None = None) -> DataFrame:
    """Cut every document (doc_id, text) into prefix, middle and suffix at line ends, and put the middle last.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``psm``: prefix first; ``spm``:
    suffix first; ``plain``: unchanged), ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output``. The cuts follow from the doc_id and the seed
    alone, so every run gives the same examples.

    Null and empty texts, and texts that contain one of the marks, stay plain
    (null as an empty text). Rows without a doc_id share their draws; repeated
    rows give repeated results. Other columns are ignored. An empty table gives
    an empty result.
    """
    config = config or MiddleConfig()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, texts = batch.column("doc_id"), pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays([ids, *_rearranged(ids.to_pylist(), texts, config)], names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""

    def between(a: str, b: str) -> Column:
        return F.substring_index(F.substring_index(output, a, -1), b, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == PSM, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == SPM, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
