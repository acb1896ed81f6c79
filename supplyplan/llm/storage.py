"""Intermediate tables of multi-pass jobs."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from supplyplan.session import materialize, work_dir

_written: ContextVar[list | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Cuts the lineage like a checkpoint, so a lost executor costs no
    recomputation, and later passes read only the columns they use. The table
    is removed at the end of the ``frees_tables`` function that wrote it, or
    else when the session's file system closes.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(target)
    if _written.get() is not None:
        _written.get().append((files, target))
    return spark.read.schema(df.schema).parquet(path)


def frees_tables(function: Callable) -> Callable:
    """Compute the DataFrame a function returns, then remove the tables it stored on the way.

    The result becomes a checkpoint, which Spark removes once nothing refers to it.
    """

    @wraps(function)
    def run(*args, **kwargs):
        token = _written.set([])
        try:
            result = function(*args, **kwargs)
            return materialize(result) if isinstance(result, DataFrame) else result
        finally:
            for files, target in _written.get():
                files.delete(target, True)
            _written.reset(token)

    return run
