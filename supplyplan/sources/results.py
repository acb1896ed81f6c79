"""Writing a run's result tables with a manifest, and auditing a written result set.

A result set is a folder with ``metadata.json``, the manifest, and one folder
per run, which holds the run's tables under their ``<stage>_<table>`` names, its
metrics and its decision trace. The manifest is written last and names the
folder and the tables of its run. So a rerun replaces the whole set at once:
until it has finished, readers see the set before, and afterwards no table that
only the earlier run wrote. Folders of replaced runs can be removed at any time.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import supplyplan

SCHEMA_VERSION = "1.0"
MANIFEST = "metadata.json"
# Column types of CSV tables, which the files themselves cannot keep.
SCHEMAS = "table_schemas"
FORECAST_TABLE = "demand_intelligence_forecast_df"
FINANCE_TABLE = "financial_impact_financial_table_df"
REQUIRED_TABLES = (FORECAST_TABLE, FINANCE_TABLE)


def write_table(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        schema = df.sparkSession.createDataFrame([(df.schema.json(),)], "value string")
        schema.write.mode("overwrite").text(f"{out_dir.rstrip('/')}/{SCHEMAS}/{name}")
    else:
        writer.format(fmt).save(path)
    return name


def read_result(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = f"{out_dir.rstrip('/')}/{name}"
    if fmt == "csv":
        stored = spark.read.text(f"{out_dir.rstrip('/')}/{SCHEMAS}/{name}").first()[0]
        reader = spark.read.schema(StructType.fromJson(json.loads(stored)))
        return reader.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return spark.read.format(fmt).load(path)


def write_manifest(
    spark: SparkSession,
    out_dir: str,
    tables: list[str],
    data_mode: str,
    config_name: str,
    configuration: dict,
    fmt: str = "parquet",
    set_aside: list[str] | None = None,
    folder: str = "",
) -> None:
    """Write the manifest as the last step of a run.

    ``set_aside`` names the tables of rejected rows, which may be empty;
    ``folder`` is where the tables are, relative to ``out_dir``.
    """
    row = {
        "schema_version": SCHEMA_VERSION,
        "generated_at": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "config_name": config_name,
        "data_mode": data_mode,
        "pipeline_version": supplyplan.__version__,
        "table_format": fmt,
        "folder": folder,
        "artifacts_generated": list(tables),
        "set_aside": list(set_aside or []),
        "configuration_used": json.dumps(configuration, sort_keys=True, default=str),
    }
    schema = (
        "schema_version string, generated_at string, config_name string, data_mode string, "
        "pipeline_version string, table_format string, folder string, artifacts_generated array<string>, set_aside array<string>, configuration_used string"
    )
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").json(f"{out_dir.rstrip('/')}/{MANIFEST}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def audit_results(spark: SparkSession, out_dir: str, required=REQUIRED_TABLES) -> DataFrame:
    """``Table, Rows, Status, Valid`` for every listed or required table of a result set.

    Status is ``ok`` for a present non-empty table, ``empty`` for zero rows
    and ``missing`` when it cannot be read. The set is valid only with a
    manifest of version 1.0 and a data mode, and every row ``ok``.
    """
    out_dir = out_dir.rstrip("/")
    manifest_ok, listed, fmt, tables_dir = False, [], "parquet", out_dir
    if _exists(spark, f"{out_dir}/{MANIFEST}"):
        rows = spark.read.json(f"{out_dir}/{MANIFEST}").collect()
        if rows:
            m = rows[0].asDict()
            listed = list(m.get("artifacts_generated") or [])
            fmt = m.get("table_format") or "parquet"
            tables_dir = f"{out_dir}/{m.get('folder') or ''}".rstrip("/")
            manifest_ok = m.get("schema_version") == SCHEMA_VERSION and bool((m.get("data_mode") or "").strip())
    names = list(dict.fromkeys(listed + list(required)))
    counts = []
    for name in names:
        if not _exists(spark, f"{tables_dir}/{name}"):
            counts.append((name, None))
            continue
        counts.append((name, read_result(spark, tables_dir, name, fmt).count()))
    table = spark.createDataFrame(counts, "Table string, Rows long")
    status = (
        F.when(F.col("Rows").isNull(), F.lit("missing")).when(F.col("Rows") == 0, F.lit("empty")).otherwise(F.lit("ok"))
    )
    with_status = table.withColumn("Status", status)
    verdict = with_status.agg(F.coalesce(F.bool_and(F.col("Status") == "ok"), F.lit(True)).alias("all_ok"))
    return with_status.crossJoin(verdict).select(
        "Table", "Rows", "Status", (F.col("all_ok") & F.lit(manifest_ok)).alias("Valid")
    )
