"""Customer behaviour from order lines: bursts of orders, and customers won and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.schemas import ORDER_LINES
from supplyplan.sources.store import DatePartitionedStore

_LINE = ("OrderLineId", "OrderId", "OrderDate", "CustomerId", "Qty")
CUSTOMER_ORDERS = T.StructType([*(ORDER_LINES[c] for c in ("CustomerId", "OrderDate", "OrderId")), T.StructField("Units", T.DoubleType())])


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.where("CustomerId is not null").groupBy(*_LINE[:-1]).agg(F.max("Qty").alias("Qty"))


def customer_orders(lines: DataFrame) -> DataFrame:
    """Units per customer, day and order; copies of a line count once, lines without a customer don't."""
    return _distinct_lines(lines).groupBy("CustomerId", "OrderDate", "OrderId").agg(F.sum("Qty").alias("Units"))


class CustomerOrderStore:
    """Customers' orders kept current from batches of order lines, for :func:`order_bursts`.

    Built like the daily sales table: a line that comes again counts once, and a
    replayed batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, unit: str = "month"):
        self._store = DatePartitionedStore(
            spark,
            path,
            date_col="OrderDate",
            row_schema=T.StructType([ORDER_LINES[c] for c in _LINE]),
            reduce=_distinct_lines,
            derive=customer_orders,
            derived_schema=CUSTOMER_ORDERS,
            unit=unit,
        )

    def merge(self, batch: DataFrame) -> None:
        self._store.merge(batch.where("CustomerId is not null"))

    def orders(self) -> DataFrame:
        return self._store.derived()


def order_bursts(orders: DataFrame, gap_days: int = 7) -> DataFrame:
    """Longest chains of a customer's order days that lie at most ``gap_days`` apart.

    Chains are found on distinct days, of which a customer has at most one for
    each calendar day, and then add up the orders of their days. A late order can
    so join two chains into one.
    """
    in_order = Window.partitionBy("CustomerId").orderBy("OrderDate")
    new = F.coalesce(F.datediff("OrderDate", F.lag("OrderDate").over(in_order)) > gap_days, F.lit(True))
    days = orders.select("CustomerId", "OrderDate").distinct().withColumn("_first", F.when(new, F.col("OrderDate")))
    days = days.withColumn("FirstDate", F.last("_first", ignorenulls=True).over(in_order)).drop("_first")
    per_order = orders.join(days, ["CustomerId", "OrderDate"]).groupBy("CustomerId", "FirstDate", "OrderId")
    per_order = per_order.agg(F.max("OrderDate").alias("LastDate"), F.sum("Units").alias("Units"))
    return per_order.groupBy("CustomerId", "FirstDate").agg(
        F.max("LastDate").alias("LastDate"), F.count("*").alias("Orders"), F.sum("Units").alias("Units")
    ).select("CustomerId", "FirstDate", "LastDate", "Orders", "Units")


#: Customers that a sketch holds exactly, as a power of two; beyond it, counts are off by about 1 %.
SKETCH_BITS = 13


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """One small summary of its customers per SKU and day, from which any span of days can be answered."""
    known = lines.where("CustomerId is not null")
    return known.groupBy("SkuId", F.col("OrderDate").alias("Date")).agg(F.theta_sketch_agg("CustomerId", SKETCH_BITS).alias("customers"))


def _span(sketches: DataFrame, span: Column, name: str) -> DataFrame:
    return sketches.where(span).groupBy("SkuId").agg(F.theta_union_agg("customers", SKETCH_BITS).alias(name))


def _compared(before: Column, now: Column) -> dict[str, Column]:
    """Customers now, won since before and lost since; either summary may be missing."""
    count = F.coalesce(F.theta_sketch_estimate(now), F.lit(0))
    won = F.coalesce(F.theta_sketch_estimate(F.theta_difference(now, before)), count)
    lost = F.coalesce(F.theta_sketch_estimate(F.theta_difference(before, now)), F.theta_sketch_estimate(before), F.lit(0))
    return {"Customers": count, "Won": won, "Lost": lost}


def customers_between(sketches: DataFrame, before: Column, now: Column) -> DataFrame:
    """Per SKU, its customers in the days ``now``, and those won and lost against the days ``before``.

    Both are conditions on ``Date`` and may be any spans, of any length.
    """
    both = _span(sketches, before, "_before").join(_span(sketches, now, "_now"), "SkuId", "full_outer")
    return both.select("SkuId", *(c.alias(name) for name, c in _compared(F.col("_before"), F.col("_now")).items()))


def customer_retention(sketches: DataFrame) -> DataFrame:
    """Customers of each SKU per calendar quarter, with those won and lost against the quarter before."""
    quarter = F.trunc("Date", "quarter").alias("Quarter")
    quarters = sketches.groupBy("SkuId", quarter).agg(F.theta_union_agg("customers", SKETCH_BITS).alias("_now"))
    earlier = quarters.select("SkuId", F.add_months("Quarter", 3).alias("Quarter"), F.col("_now").alias("_before"))
    both = quarters.join(earlier, ["SkuId", "Quarter"], "left")
    return both.select("SkuId", "Quarter", *(c.alias(name) for name, c in _compared(F.col("_before"), F.col("_now")).items()))
