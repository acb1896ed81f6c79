"""Daily fact rows: version resolution, quarantine and a persistent fact table.

Raw fact rows may be re-sent (identical copies) or corrected later (a newer
``LoadedAt``). The fact table holds one row per ``(Date, SkuId)``: the version
with the greatest ``LoadedAt``. A key whose latest version has no sales
quantity is quarantined rather than planned on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.schemas import RAW_FACTS, require_columns
from supplyplan.sources.store import DatePartitionedStore

FACT_KEY = ("Date", "SkuId")
FACT_COLUMNS = [f.name for f in RAW_FACTS.fields]


def latest_versions(raw: DataFrame, columns=None) -> DataFrame:
    """One row per ``(Date, SkuId)``, the one with the greatest ``LoadedAt``.

    A grouped ``max_by`` aggregates partially before the shuffle, so a key
    re-sent many times is collapsed map-side instead of landing in one task.
    Rows equal in key and ``LoadedAt`` are identical, so the pick is unique.
    ``columns`` narrows the carried measures (``SalesOrderQty`` is always
    kept) so the scan reads only what a stage needs.
    """
    keep = FACT_COLUMNS if columns is None else [
        c for c in FACT_COLUMNS if c in set(columns) | {"Date", "SkuId", "SalesOrderQty", "LoadedAt"}
    ]
    require_columns(raw, keep, "latest_versions")
    return (
        raw.groupBy(*FACT_KEY)
        .agg(*[F.max_by(c, "LoadedAt").alias(c) for c in keep if c not in FACT_KEY])
        .select(*keep)
    )


def usable(latest: DataFrame) -> DataFrame:
    """Latest versions that can be planned on (sales quantity present)."""
    return latest.where(F.col("SalesOrderQty").isNotNull())


def quarantined(latest: DataFrame) -> DataFrame:
    """Keys whose latest version lacks a sales quantity."""
    return latest.where(F.col("SalesOrderQty").isNull())


def resolve_facts(raw: DataFrame, columns=None) -> DataFrame:
    """The fact table as a lazy plan: latest version per key, quarantined keys left out."""
    return usable(latest_versions(raw, columns))


class FactStore:
    """A fact table kept as Parquet, merged batch by batch.

    It holds the latest version of each key, in folders by period (month of
    ``Date`` by default). A merge rewrites only the periods its batch touches
    and takes effect as a whole, so loading the same rows again leaves the table
    unchanged, and an interrupted merge can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, unit: str = "month"):
        self.path = path.rstrip("/")
        self._store = DatePartitionedStore(spark, self.path, date_col="Date", row_schema=RAW_FACTS, reduce=latest_versions, unit=unit)

    def merge(self, batch: DataFrame) -> None:
        require_columns(batch, FACT_COLUMNS, "FactStore.merge")
        self._store.merge(batch)

    def latest(self) -> DataFrame:
        return self._store.derived()

    def facts(self) -> DataFrame:
        """The planning fact table: one row per key, quarantined keys excluded."""
        return usable(self.latest())

    def quarantine(self) -> DataFrame:
        """Keys whose latest version lacks ``SalesOrderQty``."""
        return quarantined(self.latest())
