"""Network routing: edge cleaning, endpoints, reachability, the k cheapest loop-free
routes per plant and destination, scoring and route choice.

The route search first finds the cheapest way on from every node to every
destination it reaches. It then walks all pairs' routes edge by edge, and keeps
the ``k`` beginnings per pair whose best complete route is cheapest. Each
beginning leads to a route of its own, so no route among the ``k`` cheapest is
lost, and no beginning is followed that ends in a dead end or only leads back.
The work therefore follows the number and length of the routes wanted, on
graphs with cycles as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.config import RoutingConfig
from supplyplan.operators.production import single_plants
from supplyplan.schemas import require_columns
from supplyplan.session import materialize
from supplyplan.sources.order_lines import live_lines

INF = float("inf")
SEPARATOR = " -> "
FEASIBLE_REASON = "Lowest cost feasible route"
FALLBACK_REASON = "Shortest route (infeasible capacity)"


def _blank(c):
    return c.isNull() | c.rlike(r"^\s*$")


def rejected_edges(edges: DataFrame) -> DataFrame:
    """Edges set aside because their source or target is null, empty or white space."""
    return edges.where(_blank(F.col("source")) | _blank(F.col("target")))


def clean_edges(edges: DataFrame, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """One usable edge per ``(source, target)``: the latest version, defaults filled.

    Later ``edge_seq`` supersedes earlier; without that column the cheapest,
    then widest, version is kept. A null cost becomes ``default_cost`` and a
    null capacity infinity; a negative cost fails the job.
    """
    require_columns(edges, ("source", "target"), "clean_edges")
    cols = {
        "type": F.col("type") if "type" in edges.columns else F.lit(None).cast("string"),
        "cost": F.col("cost").cast("double") if "cost" in edges.columns else F.lit(None).cast("double"),
        "capacity": F.col("capacity").cast("double")
        if "capacity" in edges.columns
        else F.lit(None).cast("double"),
    }
    kept = edges.where(~(_blank(F.col("source")) | _blank(F.col("target")))).withColumns(
        {
            "type": cols["type"],
            "cost": F.coalesce(cols["cost"], F.lit(float(cfg.default_cost))),
            "capacity": F.coalesce(cols["capacity"], F.lit(INF)),
        }
    )
    payload = F.struct("type", "cost", "capacity")
    if "edge_seq" in edges.columns:
        pick = F.max_by(payload, F.col("edge_seq"))
    else:
        pick = F.min_by(payload, F.struct(F.col("cost"), -F.col("capacity")))
    chosen = kept.groupBy("source", "target").agg(pick.alias("e"))
    cost = F.col("e.cost")
    return chosen.select(
        "source",
        "target",
        F.col("e.type").alias("type"),
        F.when(cost < 0, F.raise_error(F.lit("edge cost must not be negative")).cast("double"))
        .otherwise(cost)
        .alias("cost"),
        F.col("e.capacity").alias("capacity"),
    )


def network_endpoints(clean: DataFrame, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """Every node with its role, from literal, case-sensitive name prefixes."""
    nodes = clean.select(F.col("source").alias("Node")).union(clean.select(F.col("target").alias("Node"))).distinct()
    n = F.col("Node")
    role = (
        F.when(n.startswith(cfg.plant_prefix), F.lit("plant"))
        .when(n.startswith(cfg.customer_prefix), F.lit("customer"))
        .otherwise(F.lit("other"))
    )
    return nodes.select("Node", role.alias("Role"))


def route_sources(endpoints: DataFrame) -> DataFrame:
    return endpoints.where(F.col("Role") == "plant").select("Node")


def route_destinations(clean: DataFrame, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """Customer nodes; only when the network has none, the nodes without outgoing edges."""
    endpoints = network_endpoints(clean, cfg)
    customers = endpoints.where(F.col("Role") == "customer").select("Node")
    leaves = endpoints.select("Node").join(
        clean.select(F.col("source").alias("Node")).distinct(), "Node", "left_anti"
    )
    no_customer = customers.agg((F.count("*") == 0).alias("none"))
    return customers.unionByName(leaves.crossJoin(no_customer).where("none").select("Node"))


def reachable_pairs(clean: DataFrame, sources: DataFrame, destinations: DataFrame) -> DataFrame:
    """``(Source, Destination, MinHops)`` for every pair joined by a directed path of one or more edges.

    Breadth-first search from all plants at once over one state table
    ``(Source, node, hops, fresh)``: each round extends only the nodes first
    reached in the previous round, adds the newly reached ones and
    checkpoints the state; the loop ends when a round reaches nothing new.
    """
    links = clean.select(F.col("source").alias("node"), F.col("target").alias("next"))
    state = materialize(
        sources.select(
            F.col("Node").alias("Source"), F.col("Node").alias("node"), F.lit(0).alias("hops"), F.lit(True).alias("fresh")
        )
    )
    while True:
        reached = (
            state.where("fresh")
            .join(links, "node")
            .select("Source", F.col("next").alias("node"), (F.col("hops") + 1).alias("new_hops"))
            .groupBy("Source", "node")
            .agg(F.min("new_hops").alias("new_hops"))
        )
        merged = state.select("Source", "node", "hops").join(reached, ["Source", "node"], "full_outer")
        fresh = F.col("hops").isNull()
        state = materialize(
            merged.select("Source", "node", F.coalesce("hops", "new_hops").alias("hops"), fresh.alias("fresh"))
        )
        if state.where("fresh").isEmpty():
            break
    return (
        state.where(F.col("hops") > 0)
        .join(destinations.select(F.col("Node").alias("node")), "node", "left_semi")
        .select("Source", F.col("node").alias("Destination"), F.col("hops").cast("long").alias("MinHops"))
    )


def number_nodes(clean: DataFrame) -> DataFrame:
    """Every ``Node`` with an ``id``; ids sort as the names do within a route's text.

    Searches keep many paths, which are several times smaller as numbers than as names.
    """
    nodes = clean.select(F.col("source").alias("Node")).union(clean.select(F.col("target").alias("Node"))).distinct()
    return materialize(nodes.orderBy(F.concat("Node", F.lit(SEPARATOR))).select("Node", F.monotonically_increasing_id().alias("id")))


def numbered(rows: DataFrame, ids: DataFrame, **columns: str) -> DataFrame:
    """``rows`` with the node names in each given column replaced by ids under a new name."""
    for name, new in columns.items():
        rows = rows.join(ids.select(F.col("Node").alias(name), F.col("id").alias(new)), name).drop(name)
    return rows


def _way(cost, hops, nodes):
    """A path as a value that sorts as routes do: by cost in millionths, hops, then nodes."""
    return F.struct(cost.alias("cost"), hops.cast("long").alias("hops"), nodes.alias("nodes"))


def _start(node):
    return _way(F.lit(0).cast("long"), F.lit(0), F.array(node))


def _joined(first, then):
    """Two ways in a row; ``then`` starts at a neighbour of the last node of ``first``."""
    return _way(first["cost"] + then["cost"], first["hops"] + then["hops"], F.concat(first["nodes"], then["nodes"]))


def _step(cost):
    """The cost of one edge in millionths, so that equal sums are equal in any order of addition."""
    return F.round(cost * 1_000_000).cast("long")


def ways_on(links: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per node and destination, each edge that leads there and the best way ``rest`` from its end.

    Takes links ``(node, next, cost, capacity)`` and destinations ``id``, with
    nodes as ids. Best ways come from Bellman-Ford as joins over one state table:
    each round relaxes only the entries that changed in the previous one, and
    the loop ends when none did.
    """
    name = F.col("id")
    state = materialize(destinations.select(name.alias("next"), name.alias("Destination"), _start(name).alias("rest"), F.lit(True).alias("changed")))
    onward = links.where(F.col("node") != F.col("next"))
    while True:
        here = _way(_step(F.col("cost")), F.lit(1), F.array("node"))
        relaxed = (
            onward.join(state.where("changed").drop("changed"), "next")
            .where(F.col("node") != F.col("Destination"))
            .groupBy(F.col("node").alias("next"), "Destination")
            .agg(F.min(_joined(here, F.col("rest"))).alias("new"))
        )
        merged = state.drop("changed").join(relaxed, ["next", "Destination"], "full_outer")
        better = F.col("new").isNotNull() & (F.col("rest").isNull() | (F.col("new") < F.col("rest")))
        state = materialize(
            merged.select(
                "next", "Destination", F.when(better, F.col("new")).otherwise(F.col("rest")).alias("rest"), better.alias("changed")
            )
        )
        if state.where("changed").isEmpty():
            return materialize(onward.join(state.drop("changed"), "next").where(F.col("node") != F.col("Destination")))


def _detours(blocked: DataFrame, onward: DataFrame) -> DataFrame:
    """The best way from ``node`` to ``Destination`` that avoids the nodes in ``trail``, where there is one.

    Walks on only through nodes whose own best way runs into the trail; from
    any other node that best way is taken whole.
    """
    key = ["trail", "Destination"]
    edges = onward.select("node", "Destination", "next", _step(F.col("cost")).alias("step"), "rest")
    seen = materialize(
        blocked.select(*key, F.col("node").alias("start"), "node", _start(F.col("node")).alias("way"), F.lit(True).alias("changed")).distinct()
    )
    key.append("start")
    found = None
    while True:
        way, to = F.col("way"), F.col("next")
        walked = (
            seen.where("changed")
            .join(edges, ["node", "Destination"])
            .where(~F.array_contains("trail", to))
            .withColumn("way", way.withField("cost", way["cost"] + F.col("step")).withField("hops", way["hops"] + 1))
        )
        walked = materialize(walked.withColumn("free", ~F.arrays_overlap("trail", F.col("rest.nodes"))))
        ended = walked.where("free").select(*key, _joined(way, F.col("rest")).alias("detour"))
        found = ended if found is None else found.unionByName(ended)
        found = materialize(found.groupBy(*key).agg(F.min("detour").alias("detour")))
        reached = walked.where("not free").groupBy(*key, to.alias("node")).agg(F.min(_joined(way, _start(to))).alias("new"))
        better = F.col("new").isNotNull() & (way.isNull() | (F.col("new") < way))
        seen = materialize(
            seen.drop("changed")
            .join(reached, [*key, "node"], "full_outer")
            .select(*key, "node", F.when(better, F.col("new")).otherwise(way).alias("way"), better.alias("changed"))
        )
        if seen.where("changed").isEmpty():
            return found


def candidate_routes(
    clean: DataFrame,
    sources: DataFrame,
    destinations: DataFrame,
    cfg: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """The ``k`` cheapest loop-free routes of any length per reachable pair.

    Ordered by cost, then hops, then route text; ``Rank`` starts at 1. Costs
    are compared in millionths.
    """
    ids = number_nodes(clean)
    links = materialize(numbered(clean.select("source", "target", "cost", "capacity"), ids, source="node", target="next"))
    onward = ways_on(links, ids.join(destinations, "Node", "left_semi"))
    pair = ["Source", "Destination"]
    # ``route`` is a whole route, of which the first ``at`` nodes are settled at the cost ``spent``.
    kept = materialize(
        onward.join(ids.join(sources, "Node", "left_semi").select(F.col("id").alias("node")), "node", "left_semi")
        .select(F.col("node").alias("Source"), "Destination", "node")
        .distinct()
        .select(
            *pair,
            "node",
            F.lit(1).alias("at"),
            F.lit(0).cast("long").alias("spent"),
            _start(F.col("node")).alias("route"),
            F.lit(0.0).alias("Path_Cost"),
            F.lit(INF).alias("Path_Capacity"),
        )
    )
    columns = kept.columns
    best_first = Window.partitionBy(*pair).orderBy("route")
    ahead = F.count_if(~F.col("clash")).over(best_first.rowsBetween(Window.unboundedPreceding, -1))
    unfinished = F.col("node") != F.col("Destination")
    whole_pair = Window.partitionBy(*pair)
    marks = {"ahead": ahead, "mixed": F.max("clash").over(whole_pair), "open": F.max(unfinished | F.col("clash")).over(whole_pair)}
    trail, spent = F.slice("route.nodes", 1, F.col("at")), F.col("spent") + _step(F.col("cost"))
    done, most = [], None
    while left := kept.where(unfinished).count():
        most = most or left
        if left < most / 2:  # ways to destinations whose pairs are all done are no longer needed
            most = left
            onward = materialize(onward.join(kept.select("Destination").distinct(), "Destination", "left_semi"))
        grown = (
            kept.where(unfinished)
            .join(onward, ["node", "Destination"])
            .withColumn("trail", trail)
            .where(~F.array_contains("trail", F.col("next")))
            .select(
                *pair,
                F.col("next").alias("node"),
                (F.col("at") + 1).alias("at"),
                spent.alias("spent"),
                _way(spent + F.col("rest.cost"), F.col("at") + F.col("rest.hops"), F.concat("trail", "rest.nodes")).alias("route"),
                (F.col("Path_Cost") + F.col("cost")).alias("Path_Cost"),
                F.least("Path_Capacity", "capacity").alias("Path_Capacity"),
                F.arrays_overlap("trail", "rest.nodes").alias("clash"),
            )
        )
        pool = grown.unionByName(kept.where(~unfinished).withColumn("clash", F.lit(False)))
        # A clashing route is a lower bound: with k real routes ahead of it, its beginning can go.
        pool = materialize(pool.withColumns(marks).where(F.col("ahead") < cfg.k).drop("ahead"))
        done.append(pool.where("not open").select(columns))
        clashing = pool.where("clash").withColumn("trail", F.slice("route.nodes", 1, F.col("at") - 1))
        if clashing.isEmpty():
            kept = pool.where("open").select(columns)
            continue
        detours = _detours(clashing.select("trail", "Destination", "node"), onward).withColumnRenamed("start", "node")
        before = _way(F.col("spent"), F.col("at") - 1, F.col("trail"))
        around = clashing.join(detours, ["trail", "Destination", "node"]).withColumn("route", _joined(before, F.col("detour")))
        again = pool.where("mixed and not clash").select(columns).unionByName(around.select(columns))
        ranked = again.withColumn("Rank", F.row_number().over(best_first)).where(F.col("Rank") <= cfg.k)
        kept = materialize(pool.where("open and not mixed").select(columns).unionByName(ranked.select(columns)))
    for routes in done:
        kept = kept.unionByName(routes)
    return _named_routes(kept.withColumn("Rank", F.row_number().over(best_first)), ids)


def _named_routes(routes: DataFrame, ids: DataFrame) -> DataFrame:
    """Ranked routes with their nodes' names instead of ids."""
    key = [F.col(c).alias(f"_{c}") for c in ("Source", "Destination")]
    nodes = routes.select(*key, "Rank", "Path_Cost", "Path_Capacity", F.posexplode("route.nodes").alias("place", "id")).join(ids, "id")
    names = F.transform(F.sort_array(F.collect_list(F.struct("place", "Node"))), lambda n: n["Node"])
    whole = nodes.groupBy("_Source", "_Destination", "Rank", "Path_Cost", "Path_Capacity").agg(names.alias("names"))
    return whole.select(
        F.get("names", F.lit(0)).alias("Source"),
        F.element_at("names", -1).alias("Destination"),
        "Rank",
        F.array_join("names", SEPARATOR).alias("Route"),
        "Path_Cost",
        (F.size("names") - 1).cast("long").alias("Hops"),
        "Path_Capacity",
    )


def score_routes(candidates: DataFrame, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """Candidates within the hop limit with their capacity verdict (strictly above the threshold)."""
    return candidates.where(F.col("Hops") <= cfg.max_hops).withColumn(
        "Capacity_Feasible", F.col("Path_Capacity") > float(cfg.capacity_threshold)
    )


def select_routes(candidates: DataFrame, cfg: RoutingConfig = RoutingConfig()) -> DataFrame:
    """One route per pair: the best-ranked feasible candidate within the hop limit, else candidate 1.

    Ranks follow cost, so the best-ranked feasible candidate is the cheapest
    one. The fallback may exceed the hop limit and is flagged infeasible.
    """
    usable = (F.col("Hops") <= cfg.max_hops) & (F.col("Path_Capacity") > float(cfg.capacity_threshold))
    chosen = candidates.groupBy("Source", "Destination").agg(
        F.count("*").cast("long").alias("Candidate_Route_Count"),
        F.min_by(
            F.struct(F.col("Route"), F.col("Path_Cost"), F.col("Hops"), usable.alias("ok")),
            F.struct(F.when(usable, F.lit(0)).otherwise(F.lit(1)), F.col("Rank")),
        ).alias("c"),
    )
    ok = F.col("c.ok")
    return chosen.select(
        "Source",
        "Destination",
        "Candidate_Route_Count",
        F.col("c.Route").alias("Selected_Route"),
        F.col("c.Path_Cost").alias("Path_Cost"),
        F.col("c.Hops").cast("long").alias("Number_of_Hops"),
        ok.alias("Capacity_Feasibility"),
        F.when(ok, F.lit(FEASIBLE_REASON)).otherwise(F.lit(FALLBACK_REASON)).alias("Selection_Reason"),
    )


def route_edges(routes: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """The edges (source, target) of each chosen route, with its ends as ``_from`` and ``_to``."""
    nodes = F.split(F.col("Selected_Route"), "\\Q" + separator + "\\E")
    last = F.size("n") - 1
    pairs = F.zip_with(
        F.slice("n", 1, last), F.slice("n", 2, last), lambda a, b: F.struct(a.alias("source"), b.alias("target"))
    )
    # Column names are case-insensitive: the route's ends get names apart from the edge's.
    return (
        routes.select(F.col("Source").alias("_from"), F.col("Destination").alias("_to"), nodes.alias("n"))
        .where(F.size("n") > 1)
        .select("_from", "_to", F.explode(pairs).alias("e"))
        .select("_from", "_to", "e.source", "e.target")
    )


def shipped_lines(lines: DataFrame, mappings: DataFrame, routes: DataFrame) -> DataFrame:
    """Order lines that were not cancelled, with the plant that ships them and why they cannot travel.

    Copies of a line count once. ``Reason`` is null for a line with a route,
    else ``no_plant``, ``no_customer`` or ``no_route``.
    """
    plants = single_plants(mappings).select("SkuId", "PlantId")
    served = routes.select(F.col("Source").alias("PlantId"), F.col("Destination").alias("CustomerId"), F.lit(True).alias("_served"))
    reason = (
        F.when(F.col("PlantId").isNull(), "no_plant").when(F.col("CustomerId").isNull(), "no_customer").when(F.col("_served").isNull(), "no_route")
    )
    # Pairs are few and distinct: hashing them spares sorting all lines.
    placed = live_lines(lines).join(plants, "SkuId", "left").join(served.hint("shuffle_hash"), ["PlantId", "CustomerId"], "left")
    return placed.select("OrderLineId", "OrderDate", "SkuId", "CustomerId", "PlantId", "Qty", reason.alias("Reason"))


def network_demand_load(shipped: DataFrame, routes: DataFrame, clean: DataFrame) -> DataFrame:
    """Units that order lines put on each edge of their routes, in total and on the busiest day.

    Lines are added up per pair and day before they spread over the edges.
    """
    per_pair = (
        shipped.where(F.col("Reason").isNull())
        .groupBy(F.col("PlantId").alias("_from"), F.col("CustomerId").alias("_to"), "OrderDate")
        .agg(F.coalesce(F.sum("Qty"), F.lit(0.0)).alias("units"))
    )
    per_day = per_pair.join(route_edges(routes), ["_from", "_to"]).groupBy("source", "target", "OrderDate").agg(F.sum("units").alias("units"))
    return (
        per_day.join(clean.select("source", "target", F.col("capacity").alias("Capacity")), ["source", "target"])
        .groupBy("source", "target", "Capacity")
        .agg(
            F.sum("units").alias("TotalUnits"),
            F.count("*").alias("LoadedDays"),
            F.max("units").alias("PeakDayUnits"),
            F.count_if(F.col("units") > F.col("Capacity")).alias("DaysOverCapacity"),
        )
    )


def bottleneck_edges(routes: DataFrame, clean: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Per edge: the number of chosen routes whose capacity it sets.

    A route's capacity is the least capacity of its edges; every edge of the
    route at that capacity sets it, so tied edges all count. Routes of
    unlimited capacity have no bottleneck. Edges that limit no route are left
    out. The route text is split on ``separator``, which node names must not
    contain.

    Popular edges (a plant's first link) lie on many routes; the join with
    the edge list is left to adaptive execution, which splits such skewed
    keys, and the final count aggregates partially before its shuffle.
    """
    hops = route_edges(routes, separator)
    per_route = Window.partitionBy("_from", "_to")
    on_route = hops.join(clean.select("source", "target", "capacity"), ["source", "target"]).withColumn(
        "_least", F.min("capacity").over(per_route)
    )
    return (
        on_route.where((F.col("capacity") == F.col("_least")) & (F.col("_least") < INF))
        .groupBy("source", "target", "capacity")
        .agg(F.count("*").cast("long").alias("Bottleneck_Routes"))
    )


def routing_summary(endpoints: DataFrame, scored: DataFrame, routes: DataFrame) -> DataFrame:
    """One row (none without routes): plants, mean hops and cost of chosen routes, candidates evaluated."""
    from supplyplan.functions.numeric import round_even

    plants = endpoints.agg(F.count_if(F.col("Role") == "plant").cast("long").alias("total_plants"))
    chosen = routes.agg(
        F.count("*").alias("n"),
        round_even(F.avg("Number_of_Hops"), 2).alias("average_network_hops"),
        round_even(F.avg("Path_Cost"), 2).alias("average_path_cost"),
    )
    evaluated = scored.agg(F.count("*").cast("long").alias("total_candidate_routes_evaluated"))
    return (
        plants.crossJoin(chosen)
        .crossJoin(evaluated)
        .where(F.col("n") > 0)
        .select("total_plants", "average_network_hops", "average_path_cost", "total_candidate_routes_evaluated")
    )
