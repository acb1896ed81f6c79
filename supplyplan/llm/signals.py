"""Counts that describe how a text is written, for quality rules and quality models."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.words import combine, mix, text_slices, word_hashes

REPEAT_WORDS = 8

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_lower", "n_digits", "n_marks", "n_stops", "n_distinct_words",
)

_OTHER, _SPACE, _SYMBOL, _UPPER, _LOWER, _DIGIT, _MARK, _STOP, _INSIDE = range(9)
_KIND = np.zeros(256, np.uint8)
_KIND[128:192] = _INSIDE  # the later bytes of a UTF-8 character
for _kind, _characters in (
    (_SPACE, b" \t\n\v\f\r"),
    (_SYMBOL, b"#*$%&|<>"),
    (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (_LOWER, b"abcdefghijklmnopqrstuvwxyz"),
    (_DIGIT, b"0123456789"),
    (_MARK, b"!?=+_~^@{}[]\\/"),
    (_STOP, b".,;:"),
):
    _KIND[list(_characters)] = _kind

_WORD = re.compile(r"[^\x20\x09-\x0D]")


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if _WORD.search(line)]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray, first: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words per text inside word windows that occur at least twice in that text."""
    n = len(words) - REPEAT_WORDS + 1
    if n <= 0:
        return np.zeros(len(first) - 1, np.int64)
    inside = np.flatnonzero(owner[:n] == owner[REPEAT_WORDS - 1 :])
    windows = combine([words[k : k + n] for k in range(REPEAT_WORDS)])[inside]
    _, member, count = np.unique(mix(windows + owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    starts = inside[count[member] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WORDS] -= 1
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=len(first) - 1)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    plain = texts.to_pylist()
    data = np.frombuffer("".join(plain).encode(), np.uint8)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    kinds = np.bincount(np.repeat(np.arange(len(plain)) * 16, size) + _KIND[data], minlength=16 * len(plain)).reshape(-1, 16)
    words, first = word_hashes(texts, lower=False)
    owner = np.repeat(np.arange(len(plain)), np.diff(first))
    return {
        "n_words": np.diff(first),
        "word_chars": size - kinds[:, _SPACE] - kinds[:, _INSIDE],
        "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": np.array([_repeated_lines(t) for t in plain], np.int64),
        "n_repeat_words": _repeated_words(words, first, owner),
        "n_lines": np.array([t.count("\n") + 1 for t in plain], np.int64),
        "n_upper": kinds[:, _UPPER],
        "n_lower": kinds[:, _LOWER],
        "n_digits": kinds[:, _DIGIT],
        "n_marks": kinds[:, _MARK],
        "n_stops": kinds[:, _STOP],
        "n_distinct_words": _distinct_words(words, owner, len(plain)),
    }


def _distinct_words(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, at = np.unique(mix(words + owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[at], minlength=texts)


def with_counts(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns and the ``COUNTS`` of each row's ``text``, in one pass over the texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = text_counts(batch.column("text"))
            columns = [*(batch.column(k) for k in keys), *(pa.array(counts[c], pa.int64()) for c in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, [*keys, *COUNTS])

    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), *(f"{c} long" for c in COUNTS)])
    return docs.select(*keys, F.col("text")).mapInArrow(run, schema)
