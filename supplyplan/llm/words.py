"""Word and shingle hashes of whole texts, computed on Arrow columns inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_ODD = (np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text, to bound a task's memory.

    A longer single text is a slice of its own; null texts count as empty.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(
    texts: pa.Array, normalise: Callable[[str], str] = str, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and each text's first word position.

    Words are runs of anything but ASCII white space, by default with A-Z
    lower-cased. ``normalise`` maps each distinct word before hashing; words it
    empties are dropped.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    owner = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists).dictionary_encode()
    table = np.fromiter(
        (xxhash.xxh3_64_intdigest(w) if (w := normalise(x)) else 0 for x in words.dictionary.to_pylist()),
        np.uint64,
        len(words.dictionary),
    )
    hashes = table[words.indices.to_numpy()] if len(table) else np.zeros(0, np.uint64)
    kept = hashes != 0
    counts = np.bincount(owner[kept], minlength=len(texts))
    return hashes[kept], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def combine(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of equally long hash columns; the order of columns matters."""
    total = np.zeros(len(columns[0]), np.uint64)
    for k, column in enumerate(columns):
        total += column * _ODD[k]
    return mix(total + np.uint64(len(columns)))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word shingles as sorted hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words, first = word_hashes(texts)
    wide = len(words) - size + 1
    grams = combine([words[k : k + wide] for k in range(size)]) if wide > 0 else np.zeros(0, np.uint64)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= size:
            yield np.unique(grams[start : end - size + 1])
        elif end > start:
            yield combine([words[k : k + 1] for k in range(start, end)])
        else:
            yield np.zeros(0, np.uint64)
