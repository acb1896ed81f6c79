"""Sorted string runs stored by common prefix, and their merge."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to agree."""
    low, high = known, min(len(a), len(b))
    if a[low : low + 8] != b[low : low + 8]:
        high = min(high, low + 8)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of a sorted run, the prefix length shared with the one before and the remaining bytes."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(ordered, ordered[1:], strict=False)]
    return shared, [s[n:] for s, n in zip(ordered, shared, strict=True)]


def _decoded(shared: list[int], tails: list[bytes]) -> Iterator[tuple[int, bytes]]:
    text = b""
    for n, tail in zip(shared, tails, strict=True):
        text = text[:n] + tail
        yield n, text


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs in a loser tree; yields the run, the prefix shared with the string before, and the string.

    Each waiting string remembers how much it shares with the last winner it
    met. Of two strings, the one sharing more comes first without a look at
    its bytes; only equal prefixes are compared, from their known end on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    sources = [_decoded(*run) for run in runs]
    heads: list[tuple[int, bytes] | None] = [next(s, None) for s in sources] + [None] * (size - len(runs))

    def play(x: int, y: int) -> tuple[int, int]:
        a, b = heads[x], heads[y]
        if a is None or b is None:
            return (y, x) if a is None else (x, y)
        if a[0] != b[0]:
            return (x, y) if a[0] > b[0] else (y, x)
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n : n + 1] <= b[1][n : n + 1]:
            heads[y] = (n, b[1])
            return x, y
        heads[x] = (n, a[1])
        return y, x

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield best, *heads[best]
        heads[best] = next(sources[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
