import math
import random

import pytest

from supplyplan.config import RoutingConfig
from supplyplan.operators import routing as rt
from supplyplan.plans import jobs

EDGE_DDL = "source string, target string, type string, cost double, capacity double, edge_seq long"


def edges_df(spark, rows):
    full = [(s, t, None, c, cap, i) for i, (s, t, c, cap) in enumerate(rows)]
    return spark.createDataFrame(full, EDGE_DDL)


def routes_of(spark, rows, cfg=RoutingConfig()):
    result = jobs.run_routing(edges_df(spark, rows), cfg)
    return {(r.Source, r.Destination): r for r in result.routes.collect()}, result


def test_capacity_decides_between_three_ways_and_is_waived_without_any(spark):
    # North is served by three depots; the cheapest way is too narrow. South hangs on one narrow link.
    ways = [(depot, cost, room) for depot, cost, room in (("S_a", 3.0, 49.0), ("S_b", 7.0, 51.0), ("S_c", 8.5, 900.0))]
    network = [("P_mill", depot, cost, 700.0) for depot, cost, _ in ways] + [(depot, "Customer_north", 1.5, room) for depot, _, room in ways]
    network += [("S_a", "Customer_south", 4.0, 12.0), ("S_a", None, 1.0, 80.0), ("P_idle", "S_end", 2.0, 80.0)]
    routes, result = routes_of(spark, network)
    chosen = {pair[1]: (r.Selected_Route, r.Path_Cost, r.Candidate_Route_Count, r.Capacity_Feasibility) for pair, r in routes.items()}
    assert chosen == {
        "Customer_north": ("P_mill -> S_b -> Customer_north", 8.5, 3, True),
        "Customer_south": ("P_mill -> S_a -> Customer_south", 7.0, 1, False),
    }
    assert routes["P_mill", "Customer_north"].Selection_Reason == "Lowest cost feasible route"
    assert result.summary.first().total_plants == 2 and result.rejected.count() == 1


def test_network_without_usable_links_has_no_routes(spark):
    routes, result = routes_of(spark, [(None, "Customer_east", 1.0, 60.0), ("P_mill", "  ", 1.0, 60.0)])
    assert not routes and result.summary.isEmpty() and result.rejected.count() == 2


def test_capacity_of_exactly_the_threshold_is_infeasible(spark):
    routes, _ = routes_of(spark, [("P_1", "Customer_A", 10.0, 50.0)])
    r = routes[("P_1", "Customer_A")]
    assert not r.Capacity_Feasibility and r.Selection_Reason == "Shortest route (infeasible capacity)"


def test_overlong_candidates_fall_back_beyond_the_hop_limit(spark):
    chain = [("P_1", "S_1", 1.0, 500.0)] + [(f"S_{i}", f"S_{i + 1}", 1.0, 500.0) for i in range(1, 8)]
    chain.append(("S_8", "Customer_A", 1.0, 500.0))
    routes, result = routes_of(spark, chain)
    r = routes[("P_1", "Customer_A")]
    assert r.Number_of_Hops == 9 and not r.Capacity_Feasibility
    assert result.scored.count() == 0


def test_latest_edge_version_wins_and_defaults_fill(spark):
    edges = spark.createDataFrame(
        [("P_1", "S_1", "a", 10.0, 5.0, 1), ("P_1", "S_1", "b", None, None, 2), (" ", "S_1", "c", 1.0, 1.0, 3)],
        EDGE_DDL,
    )
    clean = rt.clean_edges(edges).collect()
    assert len(clean) == 1
    assert (clean[0].type, clean[0].cost, clean[0].capacity) == ("b", 50.0, math.inf)
    assert rt.rejected_edges(edges).count() == 1


def test_negative_cost_fails(spark):
    edges = edges_df(spark, [("P_1", "Customer_A", -1.0, 10.0)])
    with pytest.raises(Exception):
        rt.clean_edges(edges).collect()


def test_leaves_are_destinations_only_without_customers(spark):
    clean = rt.clean_edges(edges_df(spark, [("P_1", "S_1", 1.0, 1.0), ("S_1", "S_2", 1.0, 1.0)]))
    assert {r.Node for r in rt.route_destinations(clean).collect()} == {"S_2"}
    clean2 = rt.clean_edges(edges_df(spark, [("P_1", "S_1", 1.0, 1.0), ("S_1", "Customer_X", 1.0, 1.0)]))
    assert {r.Node for r in rt.route_destinations(clean2).collect()} == {"Customer_X"}


def brute_force(rows, k):
    adj = {}
    for s, t, c, cap in rows:
        adj.setdefault(s, []).append((t, c, cap))
    nodes = {s for s, *_ in rows} | {t for _, t, *_ in rows}
    plants = sorted(n for n in nodes if n.startswith("P_"))
    dests = {n for n in nodes if n.startswith("Customer")}
    found = {}

    def walk(src, path, cost, cap):
        for t, c, e_cap in adj.get(path[-1], []):
            if t in path:
                continue
            p = path + [t]
            if t in dests:
                found.setdefault((src, t), []).append((cost + c, len(p) - 1, " -> ".join(p), min(cap, e_cap)))
            walk(src, p, cost + c, min(cap, e_cap))

    for p in plants:
        walk(p, [p], 0.0, math.inf)
    return {pair: sorted(v, key=lambda r: (round(r[0], 6), *r[1:]))[:k] for pair, v in found.items()}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_candidates_match_brute_force_on_cyclic_graphs(spark, seed):
    rnd = random.Random(seed)
    storages = [f"S_{i}" for i in range(7)]
    rows = {}
    for p in ("P_1", "P_2", "P_3"):
        for s in rnd.sample(storages, 3):
            rows[(p, s)] = float(rnd.randint(1, 9))
    for a in storages:
        for b in rnd.sample(storages, 3):
            if a != b:
                rows[(a, b)] = float(rnd.randint(1, 9))
    for c in ("Customer_1", "Customer_2", "Customer_3"):
        for s in rnd.sample(storages, 2):
            rows[(s, c)] = float(rnd.randint(1, 9))
    # A customer with an outgoing link, so routes may pass through a customer.
    rows[("Customer_1", "S_0")] = 1.0
    edge_rows = [(s, t, c, float(rnd.choice([40, 60, 500]))) for (s, t), c in rows.items()]
    cfg = RoutingConfig(k=3)
    clean = rt.clean_edges(edges_df(spark, edge_rows), cfg)
    endpoints = rt.network_endpoints(clean, cfg)
    got = rt.candidate_routes(clean, rt.route_sources(endpoints), rt.route_destinations(clean, cfg), cfg).collect()
    by_pair = {}
    for r in got:
        by_pair.setdefault((r.Source, r.Destination), []).append((r.Rank, (r.Path_Cost, r.Hops, r.Route, r.Path_Capacity)))
    got_sorted = {pair: [v for _, v in sorted(vals)] for pair, vals in by_pair.items()}
    assert got_sorted == brute_force(edge_rows, 3)
    pairs = {(r.Source, r.Destination): r.MinHops for r in rt.reachable_pairs(
        clean, rt.route_sources(endpoints), rt.route_destinations(clean, cfg)).collect()}
    assert set(pairs) == set(got_sorted)
    for pair, mh in pairs.items():
        assert mh == min(h for _, h, _, _ in brute_force(edge_rows, 10**6)[pair])


def test_paths_never_repeat_a_node(spark):
    rows = [("P_1", "S_1", 1.0, 100.0), ("S_1", "S_2", 1.0, 100.0), ("S_2", "S_1", 1.0, 100.0), ("S_2", "Customer_A", 1.0, 100.0), ("S_1", "Customer_A", 5.0, 100.0)]
    _, result = routes_of(spark, rows)
    for r in result.candidates.collect():
        nodes = r.Route.split(" -> ")
        assert len(nodes) == len(set(nodes))


def test_bottleneck_edges_count_ties_and_skip_unlimited_routes(spark):
    rows = [
        ("P_1", "S_1", 1.0, 80.0),
        ("S_1", "Customer_A", 1.0, 80.0),  # ties with the plant link: both set the route's capacity
        ("S_1", "Customer_B", 1.0, 30.0),  # narrower than the plant link: only this one
        ("P_1", "Customer_C", 1.0, None),  # unlimited capacity: no bottleneck
        ("P_2", "S_1", 1.0, 200.0),
    ]
    _, result = routes_of(spark, rows)
    got = {(r.source, r.target): (r.capacity, r.Bottleneck_Routes) for r in rt.bottleneck_edges(result.routes, result.clean).collect()}
    assert got == {
        ("P_1", "S_1"): (80.0, 1),
        ("S_1", "Customer_A"): (80.0, 2),
        ("S_1", "Customer_B"): (30.0, 2),
    }


def test_routes_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    nodes = ["P_1", "P_2"] + [f"S_{i}" for i in range(6)] + [f"Customer_{i}" for i in range(5)]
    rows = {}
    for _ in range(40):
        s, t = rnd.sample(nodes, 2)
        if not s.startswith("Customer"):
            rows[(s, t)] = float(rnd.randint(1, 9))
    edge_rows = [(s, t, c, float(rnd.choice([40, 60, 500]))) for (s, t), c in rows.items()]

    def run(edges):
        clean = rt.clean_edges(edges)
        endpoints = rt.network_endpoints(clean)
        routes = rt.select_routes(rt.candidate_routes(clean, rt.route_sources(endpoints), rt.route_destinations(clean)))
        return sorted(tuple(r) for r in routes.collect())

    edges = edges_df(spark, edge_rows)
    assert run(edges.repartition(7)) == run(edges.coalesce(1))


@pytest.mark.parametrize("seed", [11, 12])
def test_bottleneck_edges_match_a_python_count(spark, seed):
    rnd = random.Random(seed)
    nodes = ["P_1", "P_2", "P_3"] + [f"S_{i}" for i in range(5)] + [f"Customer_{i}" for i in range(6)]
    rows = {}
    for _ in range(35):
        s, t = rnd.sample(nodes, 2)
        if not s.startswith("Customer"):
            rows[(s, t)] = (float(rnd.randint(1, 9)), rnd.choice([40.0, 60.0, 60.0, 500.0, None]))
    _, result = routes_of(spark, [(s, t, c, cap) for (s, t), (c, cap) in rows.items()])
    capacity = {(r.source, r.target): r.capacity for r in result.clean.collect()}
    want = {}
    for r in result.routes.collect():
        hops = r.Selected_Route.split(" -> ")
        caps = [capacity[(a, b)] for a, b in zip(hops, hops[1:])]
        least = min(caps)
        if math.isinf(least):
            continue
        for a, b in zip(hops, hops[1:]):
            if capacity[(a, b)] == least:
                want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r.source, r.target): r.Bottleneck_Routes for r in rt.bottleneck_edges(result.routes, result.clean).collect()}
    assert got == want and want


@pytest.mark.parametrize(("seed", "k"), [(11, 3), (12, 5), (13, 40)])
def test_fractional_costs_and_ties_match_brute_force(spark, seed, k):
    rnd = random.Random(seed)
    storages = [f"S_{i}" for i in range(6)]
    rows = [(a, b, rnd.choice([0.0, 0.1, 0.2, 0.3, 9.41]), float(rnd.randint(10, 99))) for a in storages for b in storages if a != b and rnd.random() < 0.6]
    rows += [("P_1", s, 0.1, 80.0) for s in storages[:3]] + [(s, c, 0.2, 70.0) for s in storages[2:4] for c in ("Customer_A", "Customer_B")]
    clean = rt.clean_edges(edges_df(spark, rows))
    found = {}
    routes = rt.candidate_routes(clean, rt.route_sources(rt.network_endpoints(clean)), rt.route_destinations(clean), RoutingConfig(k=k))
    for r in routes.orderBy("Source", "Destination", "Rank").collect():
        found.setdefault((r.Source, r.Destination), []).append((pytest.approx(r.Path_Cost), r.Hops, r.Route, r.Path_Capacity))
    assert brute_force(rows, k) == found


def test_a_dense_cluster_without_a_way_out_is_not_walked(spark):
    cluster = [f"S_{i}" for i in range(20)]
    rows = [(a, b, 1.0, 99.0) for a in cluster for b in cluster if a != b]
    rows += [("P_1", "S_gate", 1.0, 99.0), ("S_gate", "Customer_A", 1.0, 99.0)]
    rows += [("S_gate", s, 1.0, 99.0) for s in cluster] + [(s, "S_gate", 1.0, 99.0) for s in cluster]
    routes, _ = routes_of(spark, rows)
    assert routes["P_1", "Customer_A"].Selected_Route == "P_1 -> S_gate -> Customer_A"
    assert routes["P_1", "Customer_A"].Candidate_Route_Count == 1


def test_node_numbers_sort_as_names_do_in_route_text(spark):
    names = ["P_1", "P_10", "P_1!", "P_1 b", "P_2", "S", "S_9", "Customer_1"]
    clean = spark.createDataFrame([(a, b) for a, b in zip(names, names[1:])], "source string, target string")
    ids = sorted((r.id, r.Node) for r in rt.number_nodes(clean).collect())
    assert [n for _, n in ids] == sorted(names, key=lambda n: n + rt.SEPARATOR)
