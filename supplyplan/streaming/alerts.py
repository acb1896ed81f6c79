"""Low-stock alerts from arriving fact rows, corrected as late rows come in.

Each SKU keeps its days in the stream's state: the latest version of every row,
at most one for each calendar day. New rows are worked in, the SKU's alerts are
found again, and what changed is written to a log: alerts raised, changed or
withdrawn. No row is too late. The log is written exactly once, so the alerts
are the same however often the stream is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from supplyplan.schemas import RAW_FACTS

COVER_ROWS, ALERT_ROWS = 14, 3
ALERT = ["FirstDate", "AlertDate", "LastDate", "LowRows"]
RAISED, CHANGED, WITHDRAWN = "raised", "changed", "withdrawn"
LOG_SCHEMA = "SkuId string, FirstDate date, AlertDate date, LastDate date, LowRows long, Change string, Version long"
_STATE = "version long, days array<int>, sales array<double>, stock array<double>, loaded array<long>"


def low_stock_runs(days: np.ndarray, sales: np.ndarray, stock: np.ndarray) -> dict[int, tuple]:
    """Runs of at least three rows with less stock than the last 14 rows sold, by their first day.

    Rows come in date order. A row without stock neither continues nor ends a run.
    """
    if len(days) < COVER_ROWS:
        return {}
    sold = np.lib.stride_tricks.sliding_window_view(sales, COVER_ROWS).sum(axis=1)
    low = np.concatenate([np.zeros(COVER_ROWS - 1, bool), stock[COVER_ROWS - 1 :] < sold])
    known = ~np.isnan(stock)
    days, low = days[known], low[known]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], low.astype(int), [0]])))
    runs = zip(edges[::2], edges[1::2], strict=True)
    return {int(days[a]): (int(days[a]), int(days[a + ALERT_ROWS - 1]), int(days[b - 1]), int(b - a)) for a, b in runs if b - a >= ALERT_ROWS}


def _alerts(history: pd.DataFrame) -> dict[int, tuple]:
    usable = history[history["sales"].notna()]
    return low_stock_runs(*(usable[c].to_numpy() for c in ("days", "sales", "stock")))


def _update(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Work new rows into one SKU's history and report how its alerts changed."""
    columns = ["days", "sales", "stock", "loaded"]
    version, *kept = state.get if state.exists else (0, [], [], [], [])
    before = pd.DataFrame({c: np.array(v, float if c in ("sales", "stock") else np.int64) for c, v in zip(columns, kept, strict=True)})
    whole = pd.concat([before, *(b[columns] for b in batches)], ignore_index=True)
    whole = whole.sort_values(["days", "loaded"], kind="stable").drop_duplicates("days", keep="last")
    old, new = _alerts(before), _alerts(whole)
    state.update((version + 1, *(whole[c].tolist() for c in columns)))
    log = [(*run, RAISED if first not in old else CHANGED) for first, run in new.items() if old.get(first) != run]
    log += [(*run, WITHDRAWN) for first, run in old.items() if first not in new]
    table = pd.DataFrame(log, columns=[*ALERT, "Change"])
    for c in ALERT[:3]:
        table[c] = pd.to_datetime(table[c], unit="D").dt.date
    yield table.assign(SkuId=key[0], Version=version + 1)[["SkuId", *ALERT, "Change", "Version"]]


def start_low_stock_alerts(
    spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow the fact files arriving in ``source_dir`` and write the alert log to ``log_dir``.

    With ``available_now`` the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(RAW_FACTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir).select(
        "SkuId",
        F.unix_date("Date").alias("days"),
        F.col("SalesOrderQty").alias("sales"),
        F.col("OnHandQty").alias("stock"),
        F.unix_micros(F.col("LoadedAt").cast("timestamp")).alias("loaded"),
    )
    changes = rows.groupBy("SkuId").applyInPandasWithState(_update, LOG_SCHEMA, _STATE, "append", "NoTimeout")
    writer = changes.writeStream.format("parquet").option("path", log_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """The alerts that hold after everything in the log, one per SKU and first day."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    latest = log.groupBy("SkuId", "FirstDate").agg(F.max_by(F.struct("AlertDate", "LastDate", "LowRows", "Change"), "Version").alias("a"))
    return latest.where(F.col("a.Change") != WITHDRAWN).select("SkuId", "FirstDate", "a.AlertDate", "a.LastDate", "a.LowRows")
