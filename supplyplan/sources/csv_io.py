"""Reading the long-format CSV inputs: facts, SKU mapping and edge list.

Files are read as text with a header and columns are bound by header name, so
column order in the file does not matter. Typed columns are cast strictly: a
non-empty cell that does not parse fails the job instead of becoming null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.schemas import EDGES, FACTS, MAPPINGS, require_columns


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PATTERNS = {"date": r"^\s*\d{4}-\d{2}-\d{2}\s*$"}


def parsed(cell: Column, kind: str) -> Column:
    """A text cell as ``kind``, null unless it is written exactly as a plain number or an ISO date."""
    return F.when(cell.rlike(_PATTERNS.get(kind, _NUMBER)), cell.try_cast(kind))


def strict_cast(name: str, kind: str, present: bool = True) -> Column:
    """Cast a text column, failing on any non-empty cell that does not parse; empty cells are null."""
    if not present:
        return F.lit(None).cast(kind).alias(name)
    raw = F.col(f"`{name}`")
    blank = raw.isNull() | (F.trim(raw) == "")
    value = parsed(raw, kind)
    failure = F.raise_error(F.concat(F.lit(f"cannot read {name} as {kind}: "), raw)).cast(kind)
    return F.when(blank, F.lit(None).cast(kind)).when(value.isNull(), failure).otherwise(value).alias(name)


def read_facts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Long-format fact rows; an unparsable date or number fails the read."""
    raw = _read_text(spark, path)
    require_columns(raw, FACTS.fieldNames(), "read_facts_csv")
    typed = {f.name: strict_cast(f.name, f.dataType.simpleString()) for f in FACTS.fields if f.name != "SkuId"}
    # In a filter, the checks also run for readers that use none of the columns.
    readable = reduce(lambda a, b: a & b, (F.coalesce(c.cast("string"), F.lit("")) != "unreadable" for c in typed.values()))
    return raw.where(readable).select(*[typed.get(f.name, F.col(f.name)) for f in FACTS.fields])


def read_mappings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The SKU-to-plant mapping as four text columns; storage and group are optional."""
    raw = _read_text(spark, path)
    require_columns(raw, ("SkuId", "PlantId"), "read_mappings_csv")
    return raw.select(
        *[
            (F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None).cast("string")).alias(f.name)
            for f in MAPPINGS.fields
        ]
    )


def read_edges_csv(spark: SparkSession, path: str) -> DataFrame:
    """The edge list; ``type``, ``cost`` and ``capacity`` may be absent and then read as null.

    An ``edge_seq`` column, when present, is kept so later versions of an edge
    can supersede earlier ones.
    """
    raw = _read_text(spark, path)
    require_columns(raw, ("source", "target"), "read_edges_csv")
    cols = [
        F.col("source"),
        F.col("target"),
        (F.col("type") if "type" in raw.columns else F.lit(None).cast("string")).alias("type"),
        strict_cast("cost", "double", "cost" in raw.columns),
        strict_cast("capacity", "double", "capacity" in raw.columns),
    ]
    if "edge_seq" in raw.columns:
        cols.append(strict_cast("edge_seq", "bigint"))
    return raw.select(*cols)


EDGE_COLUMNS = tuple(EDGES.fieldNames())
