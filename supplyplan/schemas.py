"""Declared schemas of the input tables and a required-column check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

FACT_MEASURES = (
    "SalesOrderQty",
    "ProductionQty",
    "DeliveryQty",
    "FactoryIssueQty",
    "OnHandQty",
    "UnitCost",
    "Price",
)

FACTS = T.StructType(
    [T.StructField("Date", T.DateType()), T.StructField("SkuId", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FACT_MEASURES]
    + [T.StructField("Promotional_Flag", T.IntegerType())]
)

RAW_FACTS = T.StructType(FACTS.fields + [T.StructField("LoadedAt", T.TimestampNTZType())])

MAPPINGS = T.StructType(
    [
        T.StructField("SkuId", T.StringType()),
        T.StructField("PlantId", T.StringType()),
        T.StructField("StorageLocationId", T.StringType()),
        T.StructField("ProductGroup", T.StringType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("capacity", T.DoubleType()),
    ]
)

RAW_EDGES = T.StructType(EDGES.fields + [T.StructField("edge_seq", T.LongType())])

ORDER_LINES = T.StructType(
    [
        T.StructField("OrderLineId", T.LongType()),
        T.StructField("OrderId", T.LongType()),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("SkuId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("Qty", T.DoubleType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("Promotional_Flag", T.IntegerType()),
        T.StructField("Status", T.StringType()),
        T.StructField("RecordedAt", T.TimestampNTZType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("Scenario", T.StringType()),
        T.StructField("cogs_ratio", T.DoubleType()),
        T.StructField("overhead_ratio", T.DoubleType()),
        T.StructField("carrying_cost_rate", T.DoubleType()),
        T.StructField("financing_rate", T.DoubleType()),
        T.StructField("baseline_debtor_days", T.IntegerType()),
        T.StructField("demand_uplift_pct", T.DoubleType()),
        T.StructField("stockout_recovery_uplift_pct", T.DoubleType()),
        T.StructField("pack_revenue_impact_pct", T.DoubleType()),
        T.StructField("pack_consolidation_benefit_multiplier", T.DoubleType()),
        T.StructField("adopt_pack_recommendations", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "sku_daily": RAW_FACTS,
    "sku_plants": MAPPINGS,
    "network_edges": RAW_EDGES,
    "order_lines": ORDER_LINES,
    "scenarios": SCENARIOS,
}


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise a clear error when an operator's input lacks a column it needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; it has {df.columns}")
