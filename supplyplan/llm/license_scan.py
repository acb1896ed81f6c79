"""License detection by canonical digests: normalise a text, hash it whole, look the hash up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.license_texts import FULL_TEXTS, HEADERS, LONG_TEXTS, NAMED

#: A text without any of these stems, in lower case, equals no known license text or notice.
STEMS = ("licen", "permission", "redistribution", " under ")

_COPYRIGHT_LINE = r"(?m)^\W*(portions )?(copyright|\(c\)|©|all rights reserved)[^\n]*$"

#: Spellings that mean the same, in normalised text: pattern and replacement, applied in this order.
EQUIVALENT = (
    (r"\blicence", "license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon infringement", "noninfringement"),
    (r"\bmerchantibility", "merchantability"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\b(v|ver|version) ?(?=\d)", ""),
    (r"(?<=\b\d) 0\b", ""),
    (r"^(this|the) (work|software|program|file|project|text|document|content|article|code) is ", ""),
    (r"^(released|distributed|available|published|provided|made available) under ", "licensed under "),
    (r"^licensed under (the )?(terms of the )?", "licensed under "),
    (r"^spdx license identifier ", "licensed under "),
    (r" (only|or later|international)$", ""),
)


def canonical(text: Column) -> Column:
    """The text without case, copyright lines, punctuation and differences of spelling."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda t, pair: F.regexp_replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, plain)


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digest and SPDX identifier of every known license text and notice."""
    notices = [
        (identifier.format(version), f"Licensed under {name} {version}")
        for identifier, names, versions in NAMED
        for name in names
        for version in versions
    ]
    entries = [F.struct(F.lit(i).alias("license"), F.lit(t).alias("text")) for i, t in [*notices, *HEADERS, *FULL_TEXTS]]
    table = spark.range(1).select(F.inline(F.array(*entries)))
    long = F.array(*(F.struct(F.lit(d).alias("digest"), F.lit(i).alias("license")) for i, digests in LONG_TEXTS for d in digests))
    return table.select(_digest(F.col("text")).alias("digest"), "license").unionByName(spark.range(1).select(F.inline(long))).distinct()


def _may_match(text: Column) -> Column:
    lowered = F.lower(text)
    return reduce(lambda a, b: a | b, (F.concat(F.lit(" "), lowered).contains(stem) for stem in STEMS))


def license_matches(docs: DataFrame) -> DataFrame:
    """Find known licenses in documents (doc_id, text).

    A license is found if a whole text, or a whole line of one, has the
    canonical form of a known license text or notice. Returns one row per
    document, license and scope: ``doc_id``, ``license`` (SPDX identifier),
    ``scope`` (``text`` or ``line``) and ``occurrences``.

    Null and empty texts match nothing. Repeated rows add up their occurrences;
    rows without a doc_id are reported under a null doc_id. Other columns are
    ignored. An empty table gives an empty result.
    """
    likely = docs.where(_may_match(F.col("text"))).select(F.col("doc_id").cast("long"), "text")
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit("line").alias("scope"), line.alias("part")))
    whole = F.array(F.struct(F.lit("text").alias("scope"), F.col("text").alias("part")))
    parts = likely.select("doc_id", F.inline(F.concat(whole, lines))).where(_may_match(F.col("part")))
    found = parts.select("doc_id", "scope", _digest(F.col("part")).alias("digest")).join(known_licenses(docs.sparkSession), "digest")
    return found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("occurrences"))
