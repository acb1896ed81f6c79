"""Session construction and shared working folders.

Jobs that cut lineage or persist state write below the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "supplyplan.work.dir"


def build_session(app_name: str = "supplyplan", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the planning jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; ANSI mode makes bad casts fail loudly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set here only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplyplan-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's outputs, below ``supplyplan.work.dir`` or the checkpoint folder."""
    base = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return it with its lineage cut.

    Used for results read several times (multi-pass algorithms, tables
    feeding several outputs) and for the state of iterative loops. The data
    sits on shared storage, so a lost executor does not force recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
