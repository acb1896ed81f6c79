"""Key checks run before planning.

Each check returns the violating keys as a DataFrame; ``require_empty`` turns
a non-empty result into an error for strict runs, reading at most one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.schemas import require_columns


class DuplicateKeyError(ValueError):
    """Raised when a table that must be keyed has repeated keys."""


def duplicate_fact_keys(facts: DataFrame) -> DataFrame:
    """``(Date, SkuId)`` keys present in two or more rows, with row and version counts."""
    require_columns(facts, ("Date", "SkuId"), "duplicate_fact_keys")
    versions = (
        F.countDistinct("LoadedAt") if "LoadedAt" in facts.columns else F.lit(None).cast("long")
    )
    return (
        facts.groupBy("Date", "SkuId")
        .agg(F.count("*").alias("Rows"), versions.cast("long").alias("Versions"))
        .where(F.col("Rows") > 1)
    )


def duplicate_mapping_keys(mappings: DataFrame) -> DataFrame:
    """SKUs listed more than once in the mapping, with the number of distinct plants named."""
    require_columns(mappings, ("SkuId", "PlantId"), "duplicate_mapping_keys")
    return (
        mappings.groupBy("SkuId")
        .agg(F.count("*").alias("Rows"), F.countDistinct("PlantId").alias("Plants"))
        .where(F.col("Rows") > 1)
    )


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise :class:`DuplicateKeyError` when ``violations`` has any row."""
    if not violations.isEmpty():
        sample = [r.asDict() for r in violations.take(5)]
        raise DuplicateKeyError(f"{what}: repeated keys, for example {sample}")


def sales_reconciliation(facts: DataFrame, daily_sales: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Days on which the fact table and the order lines disagree on a SKU's sales.

    Both sides hold one row per (Date, SkuId). A missing side counts as 0, so a
    day without sales needs no order lines.
    """
    none = F.lit(None).cast("double")
    quantity = F.col("SalesOrderQty").cast("double")
    both = facts.select("Date", "SkuId", quantity.alias("f"), none.alias("l")).unionByName(
        daily_sales.select("Date", "SkuId", none.alias("f"), quantity.alias("l"))
    )
    sides = both.groupBy("Date", "SkuId").agg(F.max("f").alias("FactQty"), F.max("l").alias("LineQty"))
    issue = (
        F.when(F.col("FactQty").isNull(), "missing_in_facts").when(F.col("LineQty").isNull(), "missing_in_lines").otherwise("different")
    )
    return sides.withColumns(
        {"Difference": F.coalesce("LineQty", F.lit(0.0)) - F.coalesce("FactQty", F.lit(0.0)), "Issue": issue}
    ).where(F.abs("Difference") > tolerance)
