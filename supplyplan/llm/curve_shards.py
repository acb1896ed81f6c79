"""Shards cut from a Hilbert curve through several metadata columns, so that readers can skip files by any of them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.storage import frees_tables, stored

#: Each cell of the curve is ordered by a hash of this many bits, which lets a cut pass through a crowded cell.
TURN_BITS = 12


@dataclass(frozen=True)
class CurveConfig:
    """``columns`` (up to 4) are quantised to ``2 ** bits`` steps each; a file holds about ``file_bytes`` of text at most."""

    columns: tuple[str, ...] = ("lang", "source", "n_chars")
    bits: int = 4
    shards: int = 24
    file_bytes: int = 4 << 30


def record_size() -> Column:
    """Bytes of a document's text and 8 bytes for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def _number(docs: DataFrame, name: str) -> Column:
    """A number that sorts like the column: of texts the first six bytes, of nulls -1."""
    value = F.col(f"`{name}`")
    if dict(docs.dtypes)[name] == "string":
        value = F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 6)), 12, "0"), 16, 10)
    return F.coalesce(value.cast("double"), F.lit(-1.0))


def _steps(name: str, cuts: list[float]) -> Column:
    """How many cuts a value has reached."""
    return F.expr(" + ".join(["0", *(f"cast({name} >= {cut!r}D as int)" for cut in cuts)]))


def _longs(values: list[int]) -> Column:
    return F.expr(f"cast(array({', '.join(map(str, values))}) as array<bigint>)")


def _turns(n: int) -> list[int]:
    """How a Hilbert curve through ``n`` dimensions runs inside each cell, as a table.

    Inside a cell the curve is mirrored and turned: it starts at the corner
    ``entry`` and leaves along ``axis``. For each such state (``axis * 2**n +
    entry``) and each corner of the cell, the table has the corner's place on the
    curve and the state of the smaller cell there, as ``place * 256 + state``.
    """
    corners, table = 1 << n, []

    def turned(x: int, by: int) -> int:
        return (x << by | x >> (n - by)) & (corners - 1)

    for state in range(n * corners):
        axis, entry = divmod(state, corners)
        row = [0] * corners
        for place in range(corners):
            start = max(0, (place - 1) // 2 * 2)
            odd = place - 1 + place % 2 if place else 0
            rising = (odd ^ (odd + 1)).bit_length() - 1  # the axis that the curve crosses next
            inner = (axis + rising + 1) % n * corners + (entry ^ turned(start ^ start >> 1, (axis + 1) % n))
            row[entry ^ turned(place ^ place >> 1, (axis + 1) % n)] = place << 8 | inner
        table += row
    return table


def curve_index(steps: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell that ``steps`` name, each a whole number below ``2 ** bits``.

    Goes down from the highest bit, which picks a corner of the whole cube, to
    the lowest, and looks each corner up in the table of turns.
    """
    n, table = len(steps), _longs(_turns(len(steps)))

    def deeper(found: Column, unit: Column) -> Column:
        corner = reduce(lambda a, b: a + b, ((F.floor(s / unit) % 2).cast("int") * (1 << k) for k, s in enumerate(steps)))
        at = found.bitwiseAND(255).cast("int") * (1 << n) + corner + 1
        return F.shiftleft(F.shiftright(found, 8), n + 8) + F.element_at(table, at)

    units = F.array(*(F.lit(1 << bit) for bit in reversed(range(bits))))
    return F.shiftright(F.aggregate(units, F.lit(0).cast("bigint"), deeper), 8)


def _even_cuts(keys: DataFrame, parts: int) -> list[int]:
    """The keys at which parts 1, 2, ... begin, so that all parts hold about the same number of bytes.

    Adds up bytes per curve cell, and per key only in the cells where a part
    ends. Both sums have a fixed size, whatever the number of documents.
    """

    def sums(rows: DataFrame, key: Column) -> list[tuple[int, int]]:
        return sorted(map(tuple, rows.groupBy(key.alias("k")).agg(F.sum("size")).collect()))

    cell = F.shiftright("key", TURN_BITS)
    cells = sums(keys, cell)
    total = sum(size for _, size in cells)
    ends = accumulate(size for _, size in cells)
    divided = [k for (k, size), end in zip(cells, ends, strict=True) if (end - size) * parts // total != end * parts // total]
    whole = [(k << TURN_BITS, size) for k, size in cells if k not in set(divided)]
    held = sorted([*whole, *sums(keys.where(cell.isin(divided)), F.col("key"))]) if divided else whole
    cuts: list[int] = []
    for (key, size), end in zip(held, accumulate(size for _, size in held), strict=True):
        part = (2 * end - size) * parts // (2 * total)
        cuts += [key] * (part - len(cuts))
    return cuts


@frees_tables
def write_curve_shards(docs: DataFrame, path: str, config: CurveConfig | None = None) -> None:
    """Write documents (doc_id, text and the columns to prune by) as Parquet shards of nearly equal size.

    The steps of a column are its quantiles, so a value that many rows share
    doesn't waste them. Documents are sorted along the Hilbert curve through all
    columns, and the sequence is cut into runs: every file covers small ranges of
    each column, and a filter on any of them skips most files. Texts are shuffled
    once. Adds ``shard``, and ``slot``, the position in the shard; a shard of more
    than ``file_bytes`` is several files. Where the cuts fall depends on sums of
    bytes only, so one hot value doesn't fill a shard.

    Null and empty texts and null metadata are kept; nulls sort first. Repeated
    rows stay. Columns named ``shard`` or ``slot`` are replaced, others kept. An
    empty table gives an empty one.
    """
    config = config or CurveConfig()
    names = [f"step_{k}" for k in range(len(config.columns))]
    numbers = [_number(docs, c).alias(s) for c, s in zip(config.columns, names, strict=True)]
    turn = F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.select(F.struct(*docs.drop("shard", "slot").columns).alias("row"), record_size().alias("size"), turn.alias("turn"), *numbers)

    narrow = stored(rows.drop("row"), "curve-steps")
    shares = [k / 2**config.bits for k in range(1, 2**config.bits)]
    found = narrow.agg(F.sum("size").alias("size"), *(F.percentile_approx(s, shares, 10_000).alias(s) for s in names)).first()

    def keyed(table: DataFrame) -> DataFrame:
        curve = curve_index([_steps(s, found[s] or []) for s in names], config.bits)
        return table.withColumn("key", F.shiftleft(curve, TURN_BITS) + F.col("turn").bitwiseAND((1 << TURN_BITS) - 1))

    files = 1 + (found["size"] or 0) // (config.shards * config.file_bytes)
    keys = stored(keyed(narrow).select("key", "size"), "curve-keys")
    cuts = _even_cuts(keys, config.shards * files)
    part = F.size(F.filter(_longs(cuts), lambda c: c <= F.col("key")))
    counts = dict(keys.groupBy(part.alias("part")).count().collect())
    before = [sum(counts.get(p, 0) for p in range(k - k % files, k)) for k in range(config.shards * files)]

    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    (
        keyed(rows)
        .select("row", "key", "turn", part.alias("part"))
        .repartitionById(config.shards * files, "part")
        .sortWithinPartitions("key", "turn")
        .select(
            "row.*",
            F.floor(F.col("part") / files).cast("int").alias("shard"),
            (F.element_at(_longs(before), F.col("part") + 1) + place).alias("slot"),
        )
        .write.parquet(path)
    )
