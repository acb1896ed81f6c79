"""URL filtering: fixed host and path rules, and rules mined from labelled pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.storage import frees_tables, stored

_BAD = "=bad"


@dataclass(frozen=True)
class HostRule:
    """Decides for ``host`` and all its subdomains, on paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFilterConfig:
    """A mined rule blocks if at least ``confidence`` of ``least_pages`` or more labelled pages with its tokens are bad."""

    rules: tuple[HostRule, ...] = ()
    least_pages: int = 20
    confidence: float = 0.9


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_rest(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens() -> Column:
    """The distinct words of host and path; pure numbers are left out, since they name single pages."""
    words = F.split(F.lower(F.concat_ws("/", "host", "path")), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike(r"^\d+$")))


def thin_pages(pages: DataFrame, least_words: int = 50) -> DataFrame:
    """Label crawled pages (page_id, html) as ``bad`` if they show fewer than ``least_words`` words; null pages have no label.

    Scripts, styles, menus, comments and tags don't count as text.
    """
    hidden = r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    shown = F.regexp_count(F.regexp_replace("html", hidden, " "), F.lit(r"[^\x20\x09-\x0D]+"))
    return pages.select("page_id", (shown < least_words).alias("bad"))


@frees_tables
def mined_rules(pages: DataFrame, config: UrlFilterConfig) -> DataFrame:
    """Token combinations of bad pages: ``tokens`` and ``confidence``, from pages with ``tokens`` and ``bad``.

    A rule that contains a shorter rule of no lower confidence is left out.
    """
    items = F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens"))
    baskets = stored(pages.where("bad is not null").select(items.alias("items")), "url-baskets")
    total = baskets.count()
    if not total:
        return pages.sparkSession.createDataFrame([], "tokens array<string>, confidence double")
    support = config.least_pages * config.confidence / total
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support), minConfidence=config.confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD)
    rules = stored(rules.select(F.array_sort("antecedent").alias("tokens"), "confidence"), "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("sure"), F.col("tokens")[0].alias("token"))
    longer = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(shorter, "token")
    implied = longer.where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence"))
    )
    return rules.join(implied.select("tokens").distinct(), "tokens", "left_anti")


def _mined_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule of each url, through an index from a rule's first token."""
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), "confidence")
    urls = pages.select("url", "tokens").distinct().select("url", "tokens", F.explode("tokens").alias("token"))
    fits = urls.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    return fits.groupBy("url").agg(F.max_by("needed", "confidence").alias("mined"), F.max("confidence").alias("confidence"))


def _fixed_rule(rules: tuple[HostRule, ...]) -> Column:
    """The longest fitting rule as a struct (length, rule, action); null if none fits."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("length"), F.lit(r.text).alias("rule"), F.lit(r.action).alias("action")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,action:string>")


def url_verdicts(pages: DataFrame, labels: DataFrame, config: UrlFilterConfig | None = None) -> DataFrame:
    """Judge every page (page_id, url), learning from ``labels`` (page_id, bad boolean).

    The longest fixed rule that fits decides; else a page is blocked if it has
    all tokens of a mined rule, and allowed otherwise. Returns one row per
    input row: ``page_id``, ``host``, ``path``, ``rule`` (the fixed rule, or
    null), ``verdict`` (``allow`` or ``block``) and ``mined``, the tokens of the
    surest mined rule that fits.

    A null url, or one without ``://``, has no host and no path and is allowed.
    Labels that are null or lack a page are ignored; without labels nothing is
    mined. Repeated rows are judged alike. Other columns are ignored. An empty
    table gives an empty result.
    """
    config = config or UrlFilterConfig()
    pages = pages.select(F.col("page_id").cast("long"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    pages = pages.withColumn("tokens", _tokens())
    known = labels.where("bad is not null").groupBy(F.col("page_id").cast("long").alias("page_id")).agg(F.bool_or("bad").alias("bad"))
    found = _mined_verdicts(pages, mined_rules(pages.join(known, "page_id"), config))
    fixed = F.col("fixed")
    return (
        pages.withColumn("fixed", _fixed_rule(config.rules))
        .join(found, "url", "left")
        .select(
            "page_id", "host", "path", fixed.getField("rule").alias("rule"),
            F.coalesce(fixed.getField("action"), F.when(F.col("mined").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "mined",
        )
    )
