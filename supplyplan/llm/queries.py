"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.curve_shards import CurveConfig, record_size, write_curve_shards
from supplyplan.llm.decontaminate import benchmark_overlaps
from supplyplan.llm.filter_audit import filter_interactions
from supplyplan.llm.language_id import identify_languages
from supplyplan.llm.license_scan import license_matches
from supplyplan.llm.middle_fill import fill_in_middle, restored
from supplyplan.llm.near_dedup import near_duplicates
from supplyplan.llm.packing import pack_documents
from supplyplan.llm.quality_model import quality_scores
from supplyplan.llm.quality_rules import quality_verdicts
from supplyplan.llm.repeated_text import repeated_text_report
from supplyplan.llm.token_files import read_token_index, token_counts, tokenizer_definition, write_token_files
from supplyplan.llm.url_filter import HostRule, UrlFilterConfig, thin_pages, url_verdicts
from supplyplan.session import work_dir

URL_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that documents carry or consist of."""
    return license_matches(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each stays."""
    return near_duplicates(_table(spark, root, "documents"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every crawled url; pages that show hardly any text are the bad ones to learn from."""
    pages = _table(spark, root, "pages")
    return url_verdicts(pages, thin_pages(pages), UrlFilterConfig(rules=URL_RULES))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of each document."""
    return repeated_text_report(_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based quality verdict on every document."""
    return quality_verdicts(_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token files and read their index back.

    ``tokenizer`` is a tokenizer's JSON file, by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names. The files stay in the work folder.
    """
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, tokenizer_definition(tokenizer))
    return read_token_index(spark, path)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training batches of all documents, measured in tokens."""
    return pack_documents(token_counts(_table(spark, root, "documents"), tokenizer_definition()), F.col("n_tokens"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_table(spark, root, "documents"))


def curve_shards(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write all documents to shards along a curve through language, source and length, and list them as read back.

    The shards have nearly equal ``bytes``. They are written to ``path``, by
    default in the work folder.
    """
    path = path or work_dir(spark, "curve-shards")
    write_curve_shards(_table(spark, root, "documents"), path, CurveConfig())
    text = F.coalesce("text", F.lit("")).cast("binary")
    return spark.read.parquet(path).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as hashes of the output and of the text restored from it."""
    made = fill_in_middle(_table(spark, root, "documents"))
    hashes = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored(F.col("output"), F.col("form")), 256)}
    return made.withColumns(hashes).drop("output")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes in every order, per source."""
    return filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))
