"""The wide measure layout and the choice between wide and long inputs.

In the wide layout each measure is one CSV file whose first column holds the
date (under any header) and whose other columns are SKUs. ``unpivot_measure``
turns such a table into long rows; ``assemble_facts`` joins the measures onto
sales. Files are read line by line, since Spark takes minutes to plan a table
with thousands of columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.sources.csv_io import parsed, read_edges_csv, read_facts_csv, read_mappings_csv

WIDE_DIR = "Temporal Data/Unit"
# File of each measure inside the wide folder; the production file name ends in a space.
WIDE_FILES = {
    "SalesOrderQty": "Sales Order.csv",
    "ProductionQty": "Production .csv",
    "DeliveryQty": "Delivery To distributor.csv",
    "FactoryIssueQty": "Factory Issue.csv",
}
OPTIONAL_MEASURES = ("ProductionQty", "DeliveryQty", "FactoryIssueQty")
# A character that no file holds: with it as separator, a CSV reader returns whole lines.
NO_SEPARATOR = "\x01"
_CELL = r',("[^"\\]*+(?:(?:\\.|"")[^"\\]*+)*+"(?=,|$)|[^,]*)'
LONG_FILES = {"facts": "facts.csv", "mappings": "mappings.csv", "edges": "edges.csv"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclass
class WideLines:
    """A wide measure file as lines of text in ``line``, with the names of its columns."""

    lines: DataFrame
    names: list[str]


def read_wide_measure(spark: SparkSession, path: str) -> WideLines:
    """One wide measure file, headers kept exactly. All parts of the file must have the same header."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    whole = reader.csv(path, sep=NO_SEPARATOR, quote="")
    header = whole.schema.names[0]
    names = spark.read.option("header", True).csv(path, maxColumns=header.count(",") + 2).schema.names
    return WideLines(whole.toDF("line"), names)


def _cells(line: Column) -> Column:
    """The cells of a CSV line, without the quotes that may surround them."""
    any_cell = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    bare = F.transform(any_cell, lambda c: F.regexp_replace(c, '^"(.*)"$', "$1"))
    return F.when(line.contains('"'), bare).otherwise(F.split(line, ",", -1))


def _unpivot_lines(wide: WideLines) -> DataFrame:
    """Text rows ``(_date, SkuId, _cell)``; cells that a short line lacks are null."""
    skus = wide.names[1:]
    names = wide.lines.sparkSession.createDataFrame(list(enumerate(skus)), "_place int, SkuId string")
    missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.lit(len(wide.names)) - F.size("_cells"), F.lit(0)))
    cells = F.slice(F.concat("_cells", missing), 2, len(skus))
    rows = wide.lines.select(_cells(F.col("line")).alias("_cells")).select(F.get("_cells", F.lit(0)).alias("_date"), F.posexplode(cells).alias("_place", "_cell"))
    return rows.join(F.broadcast(names), "_place").select("_date", "SkuId", "_cell")


def _unpivot_columns(wide: DataFrame) -> DataFrame:
    first, skus = wide.columns[0], wide.columns[1:]
    text = wide.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in wide.columns])
    return text.unpivot([F.col(f"`{first}`").alias("_date")], [F.col(f"`{c}`") for c in skus], "SkuId", "_cell")


def unpivot_measure(wide: DataFrame | WideLines, value_name: str = "Value") -> DataFrame:
    """Long rows ``(Date, SkuId, value)``: one per input row and SKU column.

    Dates are written as ``2024-01-31`` and numbers plainly. Any other date is
    null, and any other cell (blank, null, ``nan``, ``inf``, ``5d``) gives 0.
    """
    long = _unpivot_lines(wide) if isinstance(wide, WideLines) else _unpivot_columns(wide)
    value = F.coalesce(parsed(F.col("_cell"), "double"), F.lit(0.0))
    return long.select(parsed(F.col("_date"), "date").alias("Date"), "SkuId", value.alias(value_name))


def assemble_facts(sales: DataFrame, measures: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sales rows with production, delivery and factory issue joined on ``(Date, SkuId)``.

    ``sales`` and each optional measure are long ``(Date, SkuId, Value)``
    tables. A missing table, an unmatched key or a null value gives 0; a
    null date never matches. A key repeated in a measure repeats the sales row.
    """
    measures = measures or {}
    unknown = set(measures) - set(OPTIONAL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    out = sales.select("Date", "SkuId", F.coalesce(F.col("Value"), F.lit(0.0)).alias("SalesOrderQty"))
    for name in OPTIONAL_MEASURES:
        if name in measures:
            m = measures[name].select("Date", "SkuId", F.col("Value").alias(name))
            out = out.join(m, ["Date", "SkuId"], "left")
        else:
            out = out.withColumn(name, F.lit(None).cast("double"))
    return out.select(
        "Date", "SkuId", "SalesOrderQty", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in OPTIONAL_MEASURES]
    )


def read_wide_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts from the wide folder below ``root``; the sales file is required.

    Rows whose date cannot be read belong to no day and are left out.
    """
    unit = f"{root.rstrip('/')}/{WIDE_DIR}"
    sales_path = f"{unit}/{WIDE_FILES['SalesOrderQty']}"
    if not _exists(spark, sales_path):
        raise FileNotFoundError(f"wide layout lacks the sales measure: {sales_path}")
    sales = unpivot_measure(read_wide_measure(spark, sales_path))
    others = {}
    for name in OPTIONAL_MEASURES:
        path = f"{unit}/{WIDE_FILES[name]}"
        if _exists(spark, path):
            others[name] = unpivot_measure(read_wide_measure(spark, path))
    return assemble_facts(sales, others).where("Date is not null")


@dataclass
class Dataset:
    facts: DataFrame
    mappings: DataFrame | None
    edges: DataFrame | None
    data_mode: str


def read_dataset(spark: SparkSession, root: str) -> Dataset:
    """The planning inputs below ``root``: the wide layout if its folder exists, else the long CSV files.

    The wide layout carries only the four quantity measures and no mapping or
    network, so those stay ``None``.
    """
    root = root.rstrip("/")
    if _exists(spark, f"{root}/{WIDE_DIR}"):
        return Dataset(read_wide_facts(spark, root), None, None, "wide")
    mappings = f"{root}/{LONG_FILES['mappings']}"
    edges = f"{root}/{LONG_FILES['edges']}"
    return Dataset(
        read_facts_csv(spark, f"{root}/{LONG_FILES['facts']}"),
        read_mappings_csv(spark, mappings) if _exists(spark, mappings) else None,
        read_edges_csv(spark, edges) if _exists(spark, edges) else None,
        "long",
    )
