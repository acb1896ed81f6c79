"""Short routes and deliveries within capacity, against plain enumeration on small made-up networks."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from supplyplan.operators.flows import capacity_routing, cheapest_timed_routes, cluster_units, short_routes

PLANTS, CUSTOMERS = ["P_1", "P_2"], ["Customer_A", "Customer_B", "Customer_C"]


def nodes(spark, names):
    return spark.createDataFrame([(n,) for n in names], "Node string")


def all_routes(links, most=6):
    """Every loop-free route, as {(plant, customer): [node tuple]}."""
    found, todo = defaultdict(list), [(p,) for p in PLANTS]
    while todo:
        trail = todo.pop()
        if trail[-1] in CUSTOMERS:
            found[trail[0], trail[-1]].append(trail)
        if len(trail) <= most:
            todo += [(*trail, b) for a, b in links if a == trail[-1] and b not in trail]
    return found


def by_vertices(cost, owner, uses, demand, capacity):
    """Most units and their least cost, from every corner of the set of possible deliveries."""
    rows, routes = len(demand) + len(capacity), len(cost)
    top = np.zeros((len(demand), routes))
    top[owner, np.arange(routes)] = 1
    a = np.hstack([np.vstack([top, uses]), np.eye(rows)])
    b, best = np.concatenate([demand, capacity]), (0.0, 0.0)
    for basis in combinations(range(routes + rows), rows):
        part = a[:, basis]
        if abs(np.linalg.det(part)) > 1e-9:
            x = np.linalg.solve(part, b)
            if x.min() > -1e-9:
                units = np.array([x[basis.index(k)] if k in basis else 0 for k in range(routes)])
                best = min(best, (-round(units.sum(), 6), round(float(units @ cost), 6)))
    return best


def test_deliveries_equal_the_best_possible_ones(spark):
    caps = {("P_1", "S_1"): 9.0, ("P_2", "S_1"): 7.0, ("P_2", "S_2"): 6.0, ("S_1", "S_2"): 5.0, ("S_1", "Customer_A"): 8.0, ("S_2", "Customer_A"): 9.0, ("S_2", "Customer_B"): 6.0}
    costs = {link: c for link, c in zip(caps, (1.0, 2.0, 5.0, 1.0, 3.0, 1.0, 2.0), strict=True)}
    caps[("S_2", "S_1")], costs[("S_2", "S_1")] = float("inf"), 4.0  # a way back, so the network has a cycle
    clean = spark.createDataFrame([(*link, costs[link], caps[link]) for link in caps], "source string, target string, cost double, capacity double")
    links = clean.withColumnsRenamed({"source": "node", "target": "next"})
    routes = short_routes(links, nodes(spark, PLANTS), nodes(spark, CUSTOMERS), ["cost"])
    expected = all_routes(caps)
    got = defaultdict(list)
    for r in routes.collect():
        got[r.Source, r.Destination].append(tuple(r.trail))
        assert r.cost == sum(costs[link] for link in zip(r.trail, r.trail[1:], strict=False))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}

    rng, wanted = random.Random(6), {}
    for k in range(12):
        for pair in [("P_1", "Customer_A"), ("P_2", "Customer_B"), ("P_2", "Customer_A")]:
            wanted[dt.date(2024, 1, k + 1), *pair] = float(rng.randrange(1, 14) if k else 1)
    demand = spark.createDataFrame([(*k, q) for k, q in wanted.items()] + [(dt.date(2024, 1, 1), "P_1", "Customer_C", 5.0)], "OrderDate date, Source string, Destination string, Demand double")
    plan = capacity_routing(demand, routes, clean).collect()
    for day in {k[0] for k in wanted}:
        load, served, units, cost = defaultdict(float), defaultdict(float), 0.0, 0.0
        for r in (r for r in plan if r.OrderDate == day):
            trail = r.Route.split(" -> ")
            assert r.Units > 0 and r.Path_Cost == sum(costs[link] for link in zip(trail, trail[1:], strict=False))
            for link in zip(trail, trail[1:], strict=False):
                load[link] += r.Units
            served[day, r.Source, r.Destination] += r.Units
            units, cost = units + r.Units, cost + r.Units * r.Path_Cost
        assert all(q <= caps[link] * (1 + 1e-9) for link, q in load.items())
        assert all(q <= wanted[k] * (1 + 1e-9) for k, q in served.items())
        pairs = [k for k in wanted if k[0] == day]
        ways = [(o, t) for o, k in enumerate(pairs) for t in expected[k[1:]]]
        narrow = [link for link in caps if caps[link] < float("inf")]
        uses = np.array([[link in list(zip(t, t[1:], strict=False)) for _, t in ways] for link in narrow], float)
        way_cost = np.array([sum(costs[link] for link in zip(t, t[1:], strict=False)) for _, t in ways])
        best = by_vertices(way_cost, [o for o, _ in ways], uses, [wanted[k] for k in pairs], [caps[link] for link in narrow])
        assert (-units, cost) == pytest.approx(best)


def test_many_clusters_are_solved_in_one_call():
    # The first cluster has two orders that share link 7; the second one order with a dear way around link 9.
    clusters = [
        ([1.0, 5.0], [40, 30], [6.0, 6.0], [[7], [7]], [[8.0], [8.0]]),
        ([1.0, 4.0], [50, 50], [10.0, 10.0], [[9], []], [[3.0], []]),
    ]
    arrays = [[np.array(c) for c in column] for column in list(zip(*clusters, strict=True))[:3]]
    nested = [[[np.array(r) for r in c] for c in column] for column in list(zip(*clusters, strict=True))[3:]]
    units = cluster_units(*(pd.Series(column, dtype=object) for column in arrays + nested))
    assert [u.tolist() for u in units] == [[6.0, 2.0], [3.0, 7.0]]


def test_timed_routes_equal_enumeration(spark):
    rng = random.Random(2)
    stores = [f"S_{k}" for k in range(6)]
    ends = {(rng.choice([*PLANTS, *stores]), rng.choice([*stores, *CUSTOMERS])) for _ in range(70)}
    links = {link: (float(rng.randrange(1, 6)), rng.choice([50.0, 60.0, 90.0, 90.0]), rng.choice([None, 6.0, 6.0, 12.0, 20.0])) for link in ends if link[0] != link[1]}
    pairs = [(p, c) for p in PLANTS for c in CUSTOMERS]
    expected = {pair: (None, None, None, None) for pair in pairs}
    usable = {k: v for k, v in links.items() if v[1] > 50 and v[2] is not None}
    for pair, trails in all_routes(usable).items():
        sums = [(sum(usable[x][0] for x in zip(t, t[1:], strict=False)), sum(usable[x][2] for x in zip(t, t[1:], strict=False)), len(t) - 1, " -> ".join(t)) for t in trails]
        fitting = [s for s in sums if s[1] <= 48]
        if fitting:
            cost, hours, hops, route = min(fitting)
            expected[pair] = (route, cost, hours, hops)
    table = spark.createDataFrame([(*k, *v) for k, v in links.items()], "node string, next string, cost double, capacity double, hours double")
    got = cheapest_timed_routes(table, spark.createDataFrame(pairs, "Source string, Destination string"))
    assert {(r.Source, r.Destination): tuple(r[2:]) for r in got.collect()} == expected
    assert sum(v[0] is not None for v in expected.values()) >= 3
