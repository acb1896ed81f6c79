"""Routing within limits: every short route of the network, and daily deliveries that no link is too small for.

Deliveries of one day compete only where a link might get more than it can
carry. Spark finds these links and the orders that could use them, and gives all
other orders their cheapest route. What is left falls into small clusters of
orders that share such links, and each cluster is a linear programme of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import RoutingConfig
from supplyplan.operators.routing import SEPARATOR
from supplyplan.session import materialize

PAIR = ["Source", "Destination"]


def short_routes(
    links: DataFrame, sources: DataFrame, destinations: DataFrame, sums: Iterable[str], most: dict[str, float] | None = None, max_links: int = 6
) -> DataFrame:
    """Every loop-free route of at most ``max_links`` links from a source to a destination.

    Takes links (node, next) with the numeric columns ``sums``, which are added
    up along a route; ``most`` sets upper limits to such sums. Returns ``Source``,
    ``Destination``, the sums and ``trail``, the nodes in order. Only nodes from
    which a destination is near enough are entered, so dead ends cost nothing.
    The number of routes follows from the network; chains of a few links with a
    few alternatives are meant.
    """
    sums, most = list(sums), most or {}
    near = [destinations.select(F.col("Node").alias("next"))]
    for _ in range(max_links - 1):
        before = links.join(near[-1], "next", "left_semi").select(F.col("node").alias("next"))
        near.append(materialize(near[-1].unionByName(before).distinct()))
    start = sources.select(F.col("Node").alias("Source"), F.col("Node").alias("node"), F.array("Node").alias("trail"))
    state = start.withColumns({c: F.lit(0.0) for c in sums})
    reached = []
    for left in reversed(near):
        onward = links.select("node", "next", *(F.col(c).alias(f"_{c}") for c in sums)).join(left, "next", "left_semi")
        grown = state.join(onward, "node").where(~F.array_contains("trail", F.col("next")))
        grown = grown.select(
            "Source", F.col("next").alias("node"), F.concat("trail", F.array("next")).alias("trail"), *((F.col(c) + F.col(f"_{c}")).alias(c) for c in sums)
        )
        for c, limit in most.items():
            grown = grown.where(F.col(c) <= limit)
        state = materialize(grown)
        reached.append(state.join(destinations.select(F.col("Node").alias("node")), "node", "left_semi"))
        if state.isEmpty():
            break
    routes = reached[0]
    for more in reached[1:]:
        routes = routes.unionByName(more)
    return routes.select("Source", F.col("node").alias("Destination"), *sums, "trail")


def cheapest_timed_routes(links: DataFrame, pairs: DataFrame, max_hours: float = 48.0, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """Per pair, the cheapest route within ``max_hours`` and ``cfg.max_hops`` links of enough capacity.

    Takes links (node, next, cost, capacity, hours); those without hours can't be
    used. Ties go to fewer hours, then fewer links, then the first route text.
    Pairs without such a route have nulls.
    """
    usable = links.where((F.col("capacity") > cfg.capacity_threshold) & F.col("hours").isNotNull() & (F.col("node") != F.col("next")))
    ends = (pairs.select(F.col(c).alias("Node")).distinct() for c in PAIR)
    routes = short_routes(usable, *ends, ["cost", "hours"], {"hours": max_hours}, cfg.max_hops)
    choice = F.struct(
        F.round(F.col("cost"), 6).alias("by"), "hours", F.size("trail").alias("nodes"), F.array_join("trail", SEPARATOR).alias("Route"), "cost"
    )
    best = routes.groupBy(*PAIR).agg(F.min(choice).alias("b"))
    return pairs.select(*PAIR).join(best, PAIR, "left").select(
        *PAIR, "b.Route", F.col("b.cost").alias("Path_Cost"), F.col("b.hours").alias("Path_Hours"), (F.col("b.nodes") - 1).cast("long").alias("Number_of_Hops")
    )


def cheapest_split(cost: np.ndarray, uses: np.ndarray, demand: np.ndarray, capacity: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Units per route that deliver as much as fits, at the least cost, by the simplex method.

    ``owner`` is each route's order, ``uses`` has a row per link and a column per
    route. The start, with nothing delivered, is always feasible. Two goals are
    kept in order: a step that delivers more comes before one that only saves.
    """
    orders, links, routes = len(demand), len(capacity), len(cost)
    rows = orders + links
    table = np.zeros((rows + 2, routes + rows + 1))
    table[owner, np.arange(routes)] = 1
    table[orders:rows, :routes] = uses
    table[:rows, routes:-1] = np.eye(rows)
    table[:rows, -1] = np.concatenate([demand, capacity])
    table[rows, :routes] = -1  # delivered units count first, cost second
    table[rows + 1, :routes] = cost
    basis, stuck = np.arange(routes, routes + rows), 0
    small = 1e-9 * max(1.0, cost.max(initial=0))
    while True:
        first, second = table[rows, :-1], table[rows + 1, :-1]
        better = (first < -1e-9) | ((first < 1e-9) & (second < -small))
        if not better.any():
            break
        ranked = np.where(first < -1e-9, first * 1e6, 0) + second / max(1.0, cost.max(initial=0))
        column = int(better.argmax() if stuck > rows else np.where(better, ranked, np.inf).argmin())  # by index, so that ties can't go in circles
        entry = table[:rows, column]
        ratio = np.full(rows, np.inf)
        np.divide(table[:rows, -1], entry, out=ratio, where=entry > 1e-9)
        least = ratio.min()
        row = min(np.flatnonzero(ratio <= least + 1e-12), key=lambda r: basis[r])
        stuck = 0 if least > 1e-12 else stuck + 1
        table[row] /= table[row, column]
        others = np.flatnonzero(table[:, column])
        others = others[others != row]
        table[others] -= np.outer(table[others, column], table[row])
        basis[row] = column
    units = np.zeros(routes + rows)
    units[basis] = np.maximum(table[:rows, -1], 0)
    return units[:routes]


def cluster_units(cost: pd.Series, order: pd.Series, demand: pd.Series, links: pd.Series, capacity: pd.Series) -> pd.Series:
    """Units per route of each cluster: a value holds one cluster, its routes in a row, with the contested links on each."""

    def solved(cost, order, demand, links, capacity):
        _, first, owner = np.unique(order, return_index=True, return_inverse=True)
        names, at, place = np.unique(np.concatenate(links), return_index=True, return_inverse=True)
        uses = np.zeros((len(names), len(cost)))
        uses[place, np.repeat(np.arange(len(cost)), [len(on_route) for on_route in links])] = 1
        return cheapest_split(cost, uses, demand[first], np.concatenate(capacity)[at], owner)

    return pd.Series([solved(*cluster) for cluster in zip(cost, order, demand, links, capacity, strict=True)], dtype=object)


def _clusters(contests: DataFrame) -> DataFrame:
    """Label the rows (OrderDate, Source, Destination, link) of orders that share links, directly or through others."""
    state = materialize(contests.withColumn("cluster", F.col("link")))
    while True:
        by_order = state.groupBy("OrderDate", *PAIR).agg(F.min("cluster").alias("low"))
        lower = state.join(by_order, ["OrderDate", *PAIR])
        by_link = lower.groupBy("OrderDate", "link").agg(F.min("low").alias("now"))
        moved = materialize(lower.drop("low").join(by_link, ["OrderDate", "link"]).withColumn("moved", F.col("now") < F.col("cluster")))
        state = moved.select("OrderDate", *PAIR, "link", F.col("now").alias("cluster"))
        if moved.where("moved").isEmpty():
            return state.select("OrderDate", *PAIR, "cluster").distinct()


def capacity_routing(demand: DataFrame, routes: DataFrame, clean: DataFrame) -> DataFrame:
    """Spread each day's orders over routes so that no link carries more than its capacity, at the least cost.

    Takes the demand (OrderDate, Source, Destination, Demand), the routes of
    :func:`short_routes` with ``cost`` and the cleaned links. As much as fits is
    delivered. Returns one row per day, pair and route that carries units:
    ``OrderDate``, ``Source``, ``Destination``, ``Route``, ``Units``, ``Path_Cost``.
    """
    edges = materialize(clean.select("source", "target", "capacity").withColumn("link", F.monotonically_increasing_id()))
    routes = materialize(
        routes.select(*PAIR, "cost", "trail", F.array_join("trail", SEPARATOR).alias("Route"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("trail") - 1)))
        .select(*PAIR, "cost", "Route", F.get("trail", F.col("at") - 1).alias("source_"), F.get("trail", F.col("at")).alias("target_"))
        .join(edges.select(F.col("source").alias("source_"), F.col("target").alias("target_"), "capacity", "link"), ["source_", "target_"])
        .groupBy(*PAIR, "Route", "cost")
        .agg(F.collect_list(F.struct("link", "capacity")).alias("links"))
    )
    demand = materialize(demand.where("Demand > 0").join(routes.select(*PAIR).distinct(), PAIR, "left_semi"))

    # A link is contested on a day if all orders that could use it are too much for it.
    possible = routes.select(*PAIR, F.explode("links").alias("l")).select(*PAIR, "l.link", "l.capacity").distinct()
    wanted = demand.join(possible, PAIR)
    contested = wanted.groupBy("OrderDate", "link").agg(F.sum("Demand").alias("wanted"), F.max("capacity").alias("capacity")).where("wanted > capacity")
    contests = materialize(wanted.select("OrderDate", *PAIR, "link").join(contested.select("OrderDate", "link"), ["OrderDate", "link"]))

    day = ["OrderDate", *PAIR]
    best = Window.partitionBy(*PAIR).orderBy(F.round("cost", 6), F.size("links"), "Route")
    cheapest = routes.withColumn("rank", F.row_number().over(best)).where("rank = 1").select(*PAIR, "Route", F.col("cost").alias("Path_Cost"))
    free = demand.join(contests.select(*day).distinct(), day, "left_anti").join(cheapest, PAIR)
    free = free.select(*day, "Route", F.col("Demand").alias("Units"), "Path_Cost")

    on_day = contests.groupBy(*day).agg(F.collect_set("link").alias("busy"))
    clustered = demand.withColumn("order", F.monotonically_increasing_id()).join(_clusters(contests), day)
    contested_only = F.filter("links", lambda l: F.array_contains("busy", l["link"]))
    choices = clustered.join(on_day, day).join(routes, PAIR).select(*day, "cluster", "order", "Demand", "Route", "cost", contested_only.alias("contested"))
    # Solving costs CPU, not bytes: an explicit partition count keeps adaptive execution from merging the clusters into few tasks.
    parts = int(choices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A cluster becomes one row, since most are so small that a call for each would take longer than solving it.
    on_route = (F.col(f"contested.{c}").alias(c) for c in ("link", "capacity"))
    route = F.struct(*PAIR, "Route", "cost", "order", "Demand", *on_route)
    whole = choices.repartition(parts, "OrderDate", "cluster").groupBy("OrderDate", "cluster").agg(F.sort_array(F.collect_list(route)).alias("r"))
    units = F.pandas_udf(cluster_units, "array<double>")("r.cost", "r.order", "r.Demand", "r.link", "r.capacity")
    solved = whole.select("OrderDate", F.explode(F.arrays_zip("r", units.alias("units"))).alias("s"))
    split = solved.select("OrderDate", *(f"s.r.{c}" for c in PAIR), "s.r.Route", F.col("s.units").alias("Units"), F.col("s.r.cost").alias("Path_Cost"))
    return free.unionByName(split.where("Units > 1e-9"))
