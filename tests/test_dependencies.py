"""Indispensable links and nodes against removing each one in turn, on random networks with cycles."""

import random

from supplyplan.operators import dependencies
from supplyplan.operators.dependencies import network_dependencies
from supplyplan.session import materialize


def reached(links, start, without=None):
    seen, todo = {start}, [start]
    while todo:
        here = todo.pop()
        for a, b in links:
            if a == here and b not in seen and b != without:
                seen.add(b)
                todo.append(b)
    return seen


def by_removal(links, plants, customers):
    found = {}
    for plant in plants:
        before = reached(links, plant) & customers
        cases = [("link", f"{a} -> {b}", [x for x in links if x != (a, b)], None) for a, b in links]
        cases += [("node", n, links, n) for n in {x for link in links for x in link} - {plant}]
        for kind, name, left, without in cases:
            lost = len(before - reached(left, plant, without) - {without})
            if lost:
                found[plant, kind, name] = lost
    return found


def test_dependencies_equal_removing_each_element(spark):
    rng = random.Random(5)
    for size, count in ((6, 14), (9, 22), (12, 22)):
        plants, customers = ["P_1", "P_2"], [f"Customer_{k}" for k in range(5)]
        stores = [f"S_{k}" for k in range(size)]
        links = {(rng.choice([*plants, *stores]), rng.choice([*stores, *customers, "P_2"])) for _ in range(count)}
        links |= {("P_1", "S_0"), ("S_0", "S_0"), ("S_1", "P_1")}
        clean = spark.createDataFrame(sorted(links), "source string, target string")
        nodes = lambda names: spark.createDataFrame([(n,) for n in names], "Node string")
        got = {(r.Plant, r.Kind, r.Element): r.LostDestinations for r in network_dependencies(clean, nodes(plants), nodes(customers)).collect()}
        assert got == by_removal(sorted(links), plants, set(customers))


def test_no_links_no_dependencies(spark):
    clean, nodes = spark.createDataFrame([], "source string, target string"), spark.createDataFrame([("P_1",)], "Node string")
    assert network_dependencies(clean, nodes, nodes).count() == 0


def test_customers_take_no_part_in_the_rounds(spark, monkeypatch):
    stored = []

    def counted(df):
        out = materialize(df)
        stored.append(out.count() if "Source" in out.columns else 0)
        return out

    monkeypatch.setattr(dependencies, "materialize", counted)
    links = [("P_1", "S_1"), ("P_1", "S_2"), ("S_1", "S_3"), ("S_2", "S_3"), *(("S_3", f"Customer_{k}") for k in range(200))]
    clean = spark.createDataFrame(links, "source string, target string")
    nodes = [spark.createDataFrame([(n,) for n in names], "Node string") for names in (["P_1"], [f"Customer_{k}" for k in range(200)])]
    got = {(r.Kind, r.Element): r.LostDestinations for r in network_dependencies(clean, *nodes).collect()}
    assert got == {("node", "S_3"): 200} | {("link", f"S_3 -> Customer_{k}"): 1 for k in range(200)}
    assert max(stored) < 20
