"""Keeping stored tables current from streams of arriving files.

Files arriving in a folder are read with Structured Streaming and a declared
schema; each micro-batch is merged into a store. Merging rows again changes
nothing, so a batch that is replayed after a restart yields the same table as one
uninterrupted run, and several streams can feed one store at the same time. Late
rows need no watermark: a merge rewrites every period a batch touches, however
old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from supplyplan.operators.customers import CustomerOrderStore
from supplyplan.schemas import ORDER_LINES, RAW_FACTS
from supplyplan.sources.facts import FactStore
from supplyplan.sources.order_lines import DailySalesStore


def start_upserts(
    spark: SparkSession,
    schema: StructType,
    source_dir: str,
    store: FactStore | DailySalesStore | CustomerOrderStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging Parquet files from ``source_dir`` into ``store``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, _: int) -> None:
        store.merge(batch)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_fact_stream(spark: SparkSession, source_dir: str, store: FactStore, checkpoint_dir: str, **kwargs) -> None:
    """Merge every fact file that has arrived, then stop."""
    _run(start_upserts(spark, RAW_FACTS, source_dir, store, checkpoint_dir, **kwargs))


def run_sales_stream(spark: SparkSession, source_dir: str, store: DailySalesStore | CustomerOrderStore, checkpoint_dir: str, **kwargs) -> None:
    """Merge every order-line file that has arrived, then stop."""
    _run(start_upserts(spark, ORDER_LINES, source_dir, store, checkpoint_dir, **kwargs))
