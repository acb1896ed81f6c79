"""Prices and promotions seen from the orders: discounts against the list price, and what campaigns changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.schemas import require_columns
from supplyplan.sources.order_lines import live_lines


def list_prices(facts: DataFrame) -> DataFrame:
    """Days on which a SKU's list price is known: those with a price and without a promotion."""
    known = F.col("Price").isNotNull() & (F.col("Promotional_Flag") == 0)
    return facts.where(known).select("SkuId", "Date", F.struct(F.col("Price").alias("ListPrice"), F.col("Date").alias("PriceDate")).alias("_list"))


def as_of_days(days: DataFrame, history: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """The latest ``value`` of ``history`` on or before each of ``days``, however old; null before the first one.

    Both tables have the columns ``key`` and ``day``, and ``history`` one row for
    each pair of them. One pass in day order per key fills the days in. A key has
    at most two rows for each calendar day there, whatever the number of events
    behind the days.
    """
    nothing = F.lit(None).cast(history.schema[value].dataType)
    both = history.select(key, day, value).unionByName(days.select(key, day).distinct().withColumn(value, nothing))
    merged = both.groupBy(key, day).agg(F.max(value).alias(value))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select(key, day, F.last(value, ignorenulls=True).over(before).alias(value))


def order_line_discounts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Each order line's discount against the latest list price known for its order day.

    Copies of a line count once. Lines join their price by SKU and day, so the
    lines of a best seller spread over all its days.
    """
    require_columns(lines, ("OrderLineId", "SkuId", "OrderDate", "UnitPrice"), "order_line_discounts")
    sold = lines.groupBy("OrderLineId", "SkuId", F.col("OrderDate").alias("Date")).agg(F.max("UnitPrice").alias("UnitPrice"))
    prices = as_of_days(lines.select("SkuId", F.col("OrderDate").alias("Date")), list_prices(facts), "SkuId", "Date", "_list")
    listed = F.col("_list.ListPrice")
    return sold.join(prices, ["SkuId", "Date"], "left").select(
        "OrderLineId",
        "SkuId",
        F.col("Date").alias("OrderDate"),
        "UnitPrice",
        listed.alias("ListPrice"),
        F.col("_list.PriceDate").alias("PriceDate"),
        F.when(listed > 0, (listed - F.col("UnitPrice")) / F.when(listed > 0, listed) * 100).alias("DiscountPct"),
    )


def campaigns(facts: DataFrame, gap_days: int = 7) -> DataFrame:
    """A SKU's promotion campaigns: longest chains of promotion days at most ``gap_days`` apart."""
    in_order = Window.partitionBy("SkuId").orderBy("Date")
    new = F.coalesce(F.datediff("Date", F.lag("Date").over(in_order)) > gap_days, F.lit(True))
    days = facts.where("Promotional_Flag = 1").select("SkuId", "Date", new.cast("int").alias("_new"))
    chain = F.sum("_new").over(in_order)
    dated = days.select("SkuId", "Date", chain.alias("_chain")).groupBy("SkuId", "_chain")
    return dated.agg(F.min("Date").alias("StartDate"), F.max("Date").alias("EndDate")).drop("_chain")


def promotion_effect(facts: DataFrame, lines: DataFrame, gap_days: int = 7) -> DataFrame:
    """Units and new customers of each campaign, against an equally long time before it.

    Cancelled lines don't count, copies count once. Each campaign and the time
    before it are laid out day by day, so that order lines join them by SKU and
    day. A day can belong to one campaign and to the time before others.
    """
    known = campaigns(facts, gap_days)
    length = F.datediff("EndDate", "StartDate") + 1
    day = F.explode(F.sequence(F.date_sub("StartDate", length), F.col("EndDate")))
    laid_out = known.select("SkuId", "StartDate", day.alias("OrderDate")).withColumn("_in", F.col("OrderDate") >= F.col("StartDate"))

    bought = live_lines(lines).groupBy("SkuId", "OrderDate", "CustomerId").agg(F.sum("Qty").alias("Qty"))
    within, before = F.col("_in"), ~F.col("_in")
    per_customer = (
        bought.join(laid_out, ["SkuId", "OrderDate"])
        .groupBy("SkuId", "StartDate", "CustomerId")
        .agg(
            F.sum(F.when(within, F.col("Qty"))).alias("Units"),
            F.sum(F.when(before, F.col("Qty"))).alias("UnitsBefore"),
            (F.bool_and("_in") & F.col("CustomerId").isNotNull()).alias("_new"),
        )
    )
    sums = per_customer.groupBy("SkuId", "StartDate").agg(
        F.sum("Units").alias("Units"), F.sum("UnitsBefore").alias("UnitsBefore"), F.count_if("_new").alias("NewCustomers")
    )
    units, earlier = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("Units", "UnitsBefore"))
    return known.join(sums, ["SkuId", "StartDate"], "left").select(
        "SkuId",
        "StartDate",
        "EndDate",
        units.alias("Units"),
        earlier.alias("UnitsBefore"),
        F.when(earlier != 0, (units - earlier) / F.when(earlier != 0, earlier) * 100).alias("ChangePct"),
        F.coalesce("NewCustomers", F.lit(0)).cast("long").alias("NewCustomers"),
    )
