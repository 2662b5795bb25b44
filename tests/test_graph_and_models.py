"""Identity components against a union-find, and model outputs against their baselines."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from tidewater.operators import graph
from tidewater.plans import jobs
from tidewater.plans.warehouse import FerryWarehouse


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if n in parent:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find_with_a_hot_key(spark):
    # Made-up graph: key K0 touches every node (a shared account), plus small chains.
    nodes = [f"N{i:03d}" for i in range(60)]
    edges = [(n, "K0") for n in nodes[:30]] + [(nodes[i], f"C{i // 3}") for i in range(30, 60)]
    got = graph.with_component_size(
        graph.connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                   spark.createDataFrame(edges, "node string, key string")),
        "node", "label", "size")
    want = _union_find(nodes, edges)
    assert {r["node"]: (r["label"], r["size"]) for r in got.collect()} == want


def test_components_of_a_long_chain_come_with_their_size(spark):
    # Made-up graph: each key links two neighbours, and one node has no link.
    nodes = [f"N{i:03d}" for i in range(201)]
    edges = [(nodes[i + j], f"K{i}") for i in range(199) for j in (0, 1)] + [("unknown", "K0"), (nodes[200], None)]
    got = graph.connected_components(spark.createDataFrame([(n,) for n in [*nodes, None]], "node string"),
                                     spark.createDataFrame(edges, "node string, key string"))
    want = {n: ("N000", 200) for n in nodes[:200]} | {"N200": ("N200", 1)}
    assert {r["node"]: (r["label"], r["size"]) for r in got.collect()} == want


def test_co_travel_groups_match_union_find(spark):
    raw = data_dir("sf0.001")
    t = FerryWarehouse(spark, raw).stg_reservation_details
    rows = t.where("passenger_id IS NOT NULL AND passenger_id <> ''") \
        .select("passenger_id", "reservation_id").collect()
    want = _union_find(sorted({r[0] for r in rows}), [(r[0], r[1]) for r in rows if r[1]])
    got = jobs.co_travel_groups(spark, raw).collect()
    assert {r["passenger_id"]: (r["group_id"], r["group_size"]) for r in got} == want
