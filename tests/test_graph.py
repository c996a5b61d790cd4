"""Connected components against a union-find written in plain Python."""

import random

from shoplake.operators.graph import connected_components
from shoplake.plans.identity import resolve_identities
from shoplake.plans.loading import base_table
from shoplake.schemas import CUSTOMERS


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_of_a_random_graph(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rnd = random.Random(5)
    ids = list(range(1000))
    rnd.shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    checks = []
    plain = type(df).isEmpty
    monkeypatch.setattr(type(df), "isEmpty", lambda self: checks.append(1) or plain(self))
    assert {r.label for r in connected_components(df).collect()} == {0}
    assert len(checks) <= 15


def test_identity_groups_match_union_find(spark, data_root):
    customers = base_table(spark, f"{data_root}/odd", CUSTOMERS)
    rows = customers.filter("customer_id IS NOT NULL").collect()
    edges, by_key = [], {}
    for r in rows:
        email = (r.email or "").strip().lower()
        if "@" in email:
            by_key.setdefault(("e", email), []).append(r.customer_id)
        if r.first_name is not None and r.last_name is not None and r.date_of_birth is not None:
            k = ("n", r.first_name.strip().lower(), r.last_name.strip().lower(), r.date_of_birth)
            by_key.setdefault(k, []).append(r.customer_id)
    for ids in by_key.values():
        edges += [(ids[0], x) for x in ids[1:]]
    expected = union_find(edges)
    sizes = {}
    for v in expected.values():
        sizes[v] = sizes.get(v, 0) + 1
    got = {r.customer_id: (r.group_id, r.group_size) for r in resolve_identities(customers).collect()}
    assert got == {x: (g, sizes[g]) for x, g in expected.items() if sizes[g] >= 2}
