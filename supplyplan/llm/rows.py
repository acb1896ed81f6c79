"""Keys for single rows, for filters that must not depend on unique or complete doc_ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """Every row as the struct ``row``, with a ``row_key`` that is never null and follows from ``columns``."""
    key = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    return docs.select(key.alias("row_key"), F.struct(*docs.columns).alias("row"))
