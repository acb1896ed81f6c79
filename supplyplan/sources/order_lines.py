"""Daily sales-order measures built from raw order lines.

Order lines can be delivered more than once as identical rows; each
``OrderLineId`` counts once. The daily measure per ``(Date, SkuId)`` sums the
distinct lines' quantities whatever their status or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.schemas import ORDER_LINES, require_columns
from supplyplan.sources.store import DatePartitionedStore

LINE_COLUMNS = ("OrderLineId", "OrderId", "OrderDate", "SkuId", "Qty")

DAILY_SALES = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("SkuId", T.StringType()),
        T.StructField("SalesOrderQty", T.DoubleType()),
        T.StructField("Lines", T.LongType()),
        T.StructField("Orders", T.LongType()),
    ]
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``OrderLineId``.

    Copies of a line are identical, so grouping on the id together with the
    columns the daily totals need is exact, and partial aggregation removes
    copies before the shuffle.
    """
    require_columns(lines, LINE_COLUMNS, "distinct_lines")
    return lines.groupBy("OrderLineId", "OrderId", "OrderDate", "SkuId").agg(F.max("Qty").alias("Qty"))


def live_lines(lines: DataFrame) -> DataFrame:
    """One row per order line that was not cancelled, in whatever spelling: id, day, SKU, customer and quantity."""
    cancelled = F.coalesce("Status", F.lit("")).rlike(r"(?i)^\s*cancelled\s*\z")
    return lines.where(~cancelled).groupBy("OrderLineId", "OrderDate", "SkuId", "CustomerId").agg(F.max("Qty").alias("Qty"))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Daily ``SalesOrderQty``, ``Lines`` and ``Orders`` per ``(Date, SkuId)`` from raw lines.

    Copies are removed per line, totals are taken per order, then per day.
    Each step aggregates partially before its shuffle, so a line delivered
    a huge number of times, an order with a huge number of lines and a
    SKU-day with a huge number of orders are all reduced on the map side
    instead of landing whole in one task. Shuffling the raw lines once by
    order would save an exchange but would give up that protection.
    """
    per_order = distinct_lines(lines).groupBy("OrderDate", "SkuId", "OrderId").agg(
        F.sum("Qty").alias("Qty"), F.count("*").alias("Lines")
    )
    return per_order.groupBy(F.col("OrderDate").alias("Date"), "SkuId").agg(
        F.sum("Qty").alias("SalesOrderQty"),
        F.sum("Lines").cast("long").alias("Lines"),
        F.count("*").cast("long").alias("Orders"),
    )


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines present more than once: ``OrderLineId``, ``Copies``, ``Qty``."""
    require_columns(lines, ("OrderLineId", "Qty"), "duplicate_order_lines")
    return (
        lines.groupBy("OrderLineId")
        .agg(F.count("*").alias("Copies"), F.max("Qty").alias("Qty"))
        .where(F.col("Copies") > 1)
    )


class DailySalesStore:
    """The daily sales table kept current from batches of order lines.

    The distinct lines are kept by ``OrderDate`` period (copies of a line share
    its date), and every touched period is summed anew from them, so a line
    delivered again in a later batch still counts once and a replayed batch
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, unit: str = "month"):
        self._store = DatePartitionedStore(
            spark,
            path,
            date_col="OrderDate",
            row_schema=T.StructType([ORDER_LINES[c] for c in LINE_COLUMNS]),
            reduce=distinct_lines,
            derive=daily_sales,
            derived_schema=DAILY_SALES,
            derived_date_col="Date",
            unit=unit,
        )

    def merge(self, batch: DataFrame) -> None:
        self._store.merge(batch)

    def daily(self) -> DataFrame:
        return self._store.derived()
