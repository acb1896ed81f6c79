"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.rows import keyed
from supplyplan.llm.signals import with_counts
from supplyplan.llm.storage import frees_tables, stored


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``value`` lies far on one side of its group's median.

    Junk stretches one side of a signal, so the spread is taken from the other
    side, between the median and the quartile there. ``slack`` is the distance
    that is always allowed, for groups in which a signal hardly varies.
    """

    name: str
    value: str
    high: bool
    slack: float


RULES = (
    Rule("symbols_per_word", "n_symbols / n_words", True, 0.1),
    Rule("upper_share", "n_upper / greatest(n_upper + n_lower, 1)", True, 0.2),
    Rule("dup_line_share", "n_dup_lines / n_lines", True, 0.5),
    Rule("distinct_word_share", "n_distinct_words / n_words", False, 0.3),
)


@dataclass(frozen=True)
class QualityRulesConfig:
    """Base limits, and how many spreads from the median a text may lie.

    A language and source with fewer than ``least_texts`` texts use the
    thresholds of their language, and these those of all texts.
    """

    least_words: int = 20
    repeat_percent: int = 30
    spreads: float = 8.0
    least_texts: int = 200
    sketch_k: int = 400


def _thresholds(measured: DataFrame, config: QualityRulesConfig) -> DataFrame:
    """One row of limits per (lang, source), read from quantile sketches that merge upwards."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r.name, F.lit(config.sketch_k)).alias(r.name) for r in RULES)
    )
    sketches = stored(sketches, "quantile-sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(r.name).alias(r.name) for r in RULES))

    def limit(rule: Rule) -> Column:
        middle, calm = (F.kll_sketch_get_quantile_double(rule.name, F.lit(q)) for q in (0.5, 0.25 if rule.high else 0.75))
        distance = F.greatest(config.spreads * F.abs(middle - calm), F.lit(rule.slack))
        return (middle + distance if rule.high else middle - distance).alias(f"{rule.name}_limit")

    def limits(df: DataFrame, *keys: str) -> DataFrame:
        return df.where(F.col("n") >= (config.least_texts if keys else 1)).select(*keys, F.struct(*map(limit, RULES)).alias("_".join(["by", *keys])))

    own, lang, everything = limits(sketches, "lang", "source"), limits(merged("lang"), "lang"), limits(merged())
    groups = sketches.select("lang", "source")
    joined = groups.alias("g").join(own.alias("o"), F.expr("g.lang <=> o.lang and g.source <=> o.source"), "left")
    joined = joined.join(lang.alias("l"), F.expr("g.lang <=> l.lang"), "left").join(everything, how="left")
    return joined.select("g.lang", "g.source", F.coalesce("by_lang_source", "by_lang", "by").alias("limits")).select("lang", "source", "limits.*")


@frees_tables
def quality_verdicts(docs: DataFrame, config: QualityRulesConfig | None = None) -> DataFrame:
    """Judge every document (doc_id, text, lang, source) by fixed base rules and by its group's own thresholds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``failed_rules``, the names of the adaptive rules broken.

    Null and empty texts have no words and fail the base rules; they take no
    part in the thresholds, nor do other texts that fail them. A null language
    or source is a group of its own. Repeated rows are judged alike. Other
    columns are ignored. An empty table gives an empty result.
    """
    config = config or QualityRulesConfig()
    counts = with_counts(docs.select(F.col("doc_id").cast("long"), "lang", "source", "text"), ["doc_id", "lang", "source"])
    failed = (F.col("n_words") < config.least_words) | (
        100 * F.col("n_repeat_words") > config.repeat_percent * F.col("n_words")
    )
    values = {r.name: F.when(F.col("n_words") > 0, F.expr(r.value)).otherwise(0.0).cast("double") for r in RULES}
    counts = stored(counts.withColumn("base_failed", failed).withColumns(values), "text-counts")
    limits = _thresholds(counts.where("not base_failed"), config)
    judged = counts.alias("c").join(limits.alias("t"), F.expr("c.lang <=> t.lang and c.source <=> t.source"), "left")
    broken = [
        F.when(F.col(r.name) > F.col(f"{r.name}_limit") if r.high else F.col(r.name) < F.col(f"{r.name}_limit"), F.lit(r.name))
        for r in RULES
    ]
    rules = F.array_compact(F.array(*broken))
    kept = reduce(lambda a, b: a & b, [~F.col("base_failed"), F.size(rules) == 0])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), rules.alias("failed_rules"),
    )


def drop_low_quality(docs: DataFrame, config: QualityRulesConfig | None = None) -> DataFrame:
    """The documents that pass ``quality_verdicts``, columns unchanged; every row is judged by itself."""
    rows = keyed(docs, "doc_id", "lang", "source", "text")
    verdicts = quality_verdicts(rows.select(F.col("row_key").alias("doc_id"), "row.lang", "row.source", "row.text"), config)
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(rejected, "row_key", "left_anti").select("row.*")
