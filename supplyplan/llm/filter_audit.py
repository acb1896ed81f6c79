"""How quality filters interact: what each one removes after any others, and what it costs in good documents."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import frees_tables, stored

WORD = r"[^\x20\x09-\x0D]+"


def text_failures() -> dict[str, Column]:
    """The failure conditions that depend on a text alone, over ``text`` and the array ``words``."""
    n = F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    return {
        "A": n < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n,
        "C": 100 * capitals > 2 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def _judged(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All documents as row_id, part, good and toxic, and per filter the table of failing row_ids."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    read = read.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    judged = read.select("doc_id", "part", F.sha2("text", 256).alias("digest"), *(c.alias(k) for k, c in text_failures().items()))
    judged = stored(judged.withColumn("row_id", F.monotonically_increasing_id()), "verdicts")

    # Only texts that occur more than once take part in the join on digests.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = stored(firsts.where("first < last").select("digest", "first"), "copied-texts")
    failing = {k: judged.where(k).select("row_id") for k in text_failures()}
    failing["E"] = judged.select("row_id", "doc_id", "digest").join(firsts, "digest").where("doc_id > first").select("row_id")
    failing = {k: stored(ids, f"failing-{k}") for k, ids in failing.items()}

    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    known = judged.select("row_id", "part", "doc_id").join(marks, "doc_id", "left")
    return known.select("row_id", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")), failing


def removals(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of others, per part.

    Takes rows (row_id, part, good, toxic) and one table of failing row_ids per
    filter. Returns ``part``, ``before`` (the earlier filters' letters in
    order), ``filter``, ``removed``, ``good`` and ``toxic``; sets without
    removals have no row. The order of earlier filters doesn't change who
    survives them, so each set is computed once.
    """
    flawed = rows.join(_all(list(failing.values())).distinct(), "row_id", "left_semi")
    survivors = stored(flawed.withColumn("before", F.lit("")), "survivors")
    for name, ids in failing.items():
        passed = survivors.join(ids, "row_id", "left_anti").withColumn("before", F.concat("before", F.lit(name)))
        survivors = stored(survivors.unionByName(passed), f"survivors-{name}")
    steps = []
    for name, ids in failing.items():
        removed = survivors.where(~F.col("before").contains(name)).join(ids, "row_id", "left_semi")
        sums = (F.count("*").alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
        steps.append(removed.groupBy("part", "before").agg(*sums).withColumn("filter", F.lit(name)))
    return _all(steps)


def _all(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


@frees_tables
def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five text filters in every order, and count per source what each step does.

    Documents (doc_id, text, source) fail filter A with under 200 words, B with
    fewer than half of them distinct, C with over 2 % capital letters, D with
    one of ``#$%&*|``, and E if a smaller doc_id has the same text. Labels
    (doc_id, quality, toxic) mark good and toxic ones. Returns one row per
    ``part`` (source), ``filter_order`` and ``step``: ``kept``, ``removed``,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing no
    other filter), ``good_lost``, ``toxic_lost`` and ``shapley`` (removals of
    the step's filter, summed over all orders).

    Null texts count as empty, a null source as an empty one. Rows without a
    doc_id never fail E and have no labels. Repeated rows count each; a label
    given twice counts once. Other columns are ignored. An empty table gives an
    empty result.
    """
    rows, failing = _judged(docs, labels)
    rows, names = stored(rows, "audited"), "".join(failing)
    entry = F.struct(F.concat_ws(":", "before", "filter").alias("key"), F.struct("removed", "good", "toxic").alias("value"))
    found = removals(rows, failing).groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    parts = rows.groupBy("part").agg(F.count("*").alias("total")).join(found, "part", "left")

    orders = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    table = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    table = table.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    earlier = F.array_join(F.array_sort(F.split(F.expr("left(filter_order, step - 1)"), "")), "")

    def count(before: Column, value: str) -> Column:
        return F.coalesce(F.try_element_at("found", F.concat_ws(":", before, "filter"))[value], F.lit(0)).cast("long")

    table = table.select(
        *("part", "filter_order", "step", "filter", "total"),
        count(earlier, "removed").alias("removed"),
        count(F.lit(""), "removed").alias("failing"),
        count(F.replace(F.lit(names), F.col("filter"), F.lit("")), "removed").alias("unique_fails"),
        count(earlier, "good").alias("good_lost"),
        count(earlier, "toxic").alias("toxic_lost"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return table.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
