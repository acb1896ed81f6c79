"""What the transport network depends on: single links and nodes whose loss alone cuts plants off from customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.operators.routing import SEPARATOR, number_nodes, numbered
from supplyplan.session import materialize

LINK, NODE = "link", "node"


def _paths(sources: DataFrame, links: DataFrame) -> DataFrame:
    """For every source and node it reaches, the links and nodes of one shortest path, as ``trail`` without the source."""
    start = sources.select(F.col("id").alias("Source"), F.col("id").alias("node"))
    state = materialize(start.select("*", F.array().cast("array<bigint>").alias("trail"), F.lit(True).alias("fresh")))
    while not state.where("fresh").isEmpty():
        found = (
            state.where("fresh")
            .join(links, "node")
            .groupBy("Source", F.col("next").alias("node"))
            .agg(F.min(F.concat("trail", F.array("link", "next"))).alias("new"))
        )
        merged = state.drop("fresh").join(found, ["Source", "node"], "full_outer")
        state = materialize(merged.select("Source", "node", F.coalesce("trail", "new").alias("trail"), F.col("trail").isNull().alias("fresh")))
    return state.drop("fresh")


def _entries(reached: DataFrame, links: DataFrame) -> DataFrame:
    """Per source, the links from the nodes it reaches, each with the number ``links`` of those that lead to the same node."""
    used = reached.select("Source", "node").join(links, "node").where("next <> Source")
    return used.join(used.groupBy("Source", "next").agg(F.count("*").alias("links")), ["Source", "next"])


def _shared(sets: DataFrame, entries: DataFrame) -> DataFrame:
    """The elements that all links into a node bring, either themselves or from where they start."""
    to = ["Source", "next", "links"]
    brought = sets.join(entries, ["Source", "node"]).where("element <> next").select(*to, "element")
    counted = brought.unionByName(entries.select(*to, F.col("link").alias("element"))).groupBy(*to, "element").agg(F.count("*").alias("n"))
    return counted.where("n = links").select("Source", F.col("next").alias("node"), "element")


def indispensable(links: DataFrame, sources: DataFrame, ends: DataFrame) -> DataFrame:
    """The links and nodes that every path from a source to an end uses, other than the two themselves.

    Takes links ``(node, next, link)`` and the ``id`` of sources and ends; nodes
    and links are numbers that differ. Returns ``Source``, ``node`` and ``element``.
    These are the dominators of the graph as seen from each source, for all
    sources at once. The search starts with the elements of one path per node. In
    each round an element stays only if all links into the node bring it.
    Elements only ever drop out, so the sets are right as soon as none does.
    Nodes that lead nowhere, as most customers do, can't change any other set, so
    they take no part in the rounds and get theirs at the end. Elements are rows
    and are counted, so a node with a great many links in is no burden to one task.
    """
    leading = links.select(F.col("node").alias("next")).distinct()
    inner = materialize(links.join(leading, "next", "left_semi"))
    paths = _paths(sources, inner)
    entries = materialize(_entries(paths, inner))
    itself = paths.where("node <> Source").select("Source", "node", F.col("node").alias("element"))
    sets, size = materialize(paths.select("Source", "node", F.explode("trail").alias("element"))), None
    while (now := sets.count()) != size:
        size = now
        sets = materialize(_shared(sets, entries).unionByName(itself))
    last = links.join(leading, "next", "left_anti").join(ends.select(F.col("id").alias("next")), "next", "left_semi")
    passed = sets.where("element <> node").join(ends.select(F.col("id").alias("node")), "node", "left_semi")
    return passed.unionByName(_shared(sets, _entries(paths, last)))


def network_dependencies(clean: DataFrame, sources: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per plant, every link and node whose loss alone cuts it off from destinations, with their number.

    A destination that is lost itself doesn't count. Elements that can be
    bypassed for every destination have no row.
    """
    ids = number_nodes(clean)
    # Links are numbered below zero, nodes from zero on.
    named = materialize(clean.where("source <> target").select("source", "target", (-1 - F.monotonically_increasing_id()).alias("link")))
    links = materialize(numbered(named, ids, source="node", target="next"))
    lost = indispensable(links, *(ids.join(nodes.distinct(), "Node", "left_semi").select("id") for nodes in (sources, destinations)))
    counted = lost.groupBy("Source", "element").agg(F.count("*").alias("LostDestinations"))
    names = ids.select(F.col("id").alias("element"), F.lit(NODE).alias("Kind"), F.col("Node").alias("Element_")).unionByName(
        named.select(F.col("link").alias("element"), F.lit(LINK).alias("Kind"), F.concat("source", F.lit(SEPARATOR), "target").alias("Element_"))
    )
    plants = ids.select(F.col("id").alias("Source"), F.col("Node").alias("Plant"))
    return counted.join(names, "element").join(plants, "Source").select("Plant", "Kind", F.col("Element_").alias("Element"), "LostDestinations")
