"""From raw documents to training batches, one table per stage.

Every stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the
folder with the other tables. Each result is written as Parquet and read back
as the next stage's documents, so a stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.decontaminate import drop_contaminated
from supplyplan.llm.near_dedup import drop_near_duplicates
from supplyplan.llm.packing import pack_documents
from supplyplan.llm.quality_rules import drop_low_quality
from supplyplan.llm.repeated_text import RepeatedTextConfig, drop_repeated_text
from supplyplan.llm.storage import stored
from supplyplan.llm.token_files import token_counts, tokenizer_definition

#: About fifty short words: passages of that length and more go if they repeat.
REPEATED = RepeatedTextConfig(min_bytes=200)


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that still occur more than once."""
    return drop_repeated_text(docs, REPEATED)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign the remaining documents to training batches."""
    return pack_documents(token_counts(docs, tokenizer_definition()), F.col("n_tokens"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
