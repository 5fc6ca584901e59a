"""Graph algorithms against brute-force versions on small random graphs."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import graph


def random_edges(seed, nodes=30, edges=45):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(nodes)]
    return [(rnd.choice(names), rnd.choice(names)) for _ in range(edges)]


def edge_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    pairs = random_edges(seed)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in {x for p in pairs for x in p}:
        members[find(n)].append(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    got = {r[0]: r[1] for r in graph.connected_components(edge_df(spark, pairs)).collect()}
    assert got == want


def test_components_of_a_long_path(spark):
    pairs = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    got = {r[1] for r in graph.connected_components(edge_df(spark, pairs)).collect()}
    assert got == {"p000"}


def brute_cycles(pairs, max_len):
    adj = defaultdict(set)
    for a, b in set(pairs):
        if a != b:
            adj[a].add(b)
    found = set()

    def walk(start, path):
        for nxt in adj[path[-1]]:
            if nxt == start and len(path) >= 2:
                found.add(tuple(path))
            elif nxt > start and nxt not in path and len(path) < max_len:
                walk(start, path + [nxt])

    for s in list(adj):
        walk(s, [s])
    return found


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_cycles_match_brute_force(spark, seed):
    pairs = random_edges(seed, nodes=12, edges=40)
    got = {tuple(r[0]) for r in graph.directed_cycles(edge_df(spark, pairs), 2, 6).collect()}
    assert got == brute_cycles(pairs, 6)


@pytest.mark.parametrize("seed", [7, 8])
def test_reachability_matches_bfs(spark, seed):
    pairs = random_edges(seed, nodes=40, edges=50)
    seeds = ["n00", "n01", "n02"]
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    dist = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        x = q.popleft()
        if dist[x] == 3:
            continue
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "node string")
    got = {r[0]: r[1] for r in graph.reachable_within(seed_df, edge_df(spark, pairs), 3).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark):
    pairs = random_edges(9, nodes=15, edges=40)
    weighted = defaultdict(float)
    for a, b in pairs:
        if a != b:
            weighted[(a, b)] += 1
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weighted.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        dangling = r[out == 0].sum()
        r = (1 - 0.85) / n + 0.85 * (m @ spread + dangling / n)
    node_df = spark.createDataFrame([(x,) for x in nodes], "node string")
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weighted.items()],
                                  "src string, dst string, weight double")
    got = {row[0]: row[1] for row in graph.pagerank(node_df, edges, links_per_part=2).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert got[x] == pytest.approx(r[idx[x]], rel=1e-6, abs=1e-9)


def test_shape_check_recognises_shapes(spark):
    # Made-up attempts of known shape.
    rows = []

    def add(g, kind, pairs):
        for a, b in pairs:
            rows.append((g, kind, a, b))

    add(1, "FAN-OUT", [("h", "a"), ("h", "b"), ("h", "c")])
    add(2, "FAN-IN", [("a", "h"), ("b", "h"), ("c", "h")])
    add(3, "CYCLE", [("a", "b"), ("b", "c"), ("c", "a")])
    add(4, "SCATTER-GATHER", [("s", "a"), ("s", "b"), ("a", "t"), ("b", "t")])
    add(5, "GATHER-SCATTER", [("a", "h"), ("b", "h"), ("h", "c"), ("h", "d")])
    add(6, "BIPARTITE", [("a", "c"), ("a", "d"), ("b", "c")])
    add(7, "STACK", [("a", "m"), ("b", "n"), ("m", "x"), ("n", "y"), ("m", "y")])
    add(8, "RANDOM", [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")])
    add(9, "CYCLE", [("a", "b"), ("b", "c")])
    df = spark.createDataFrame(rows, "pattern_group_id bigint, pattern_type string, "
                                     "from_bank_account_sk string, to_bank_account_sk string")
    got = {r["pattern_group_id"]: r["shape_matches"] for r in graph.pattern_shape_check(df).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: True, 6: True, 7: True, 8: True, 9: False}


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).select(F.format_string("n%04d", "id").alias("src"),
                                    F.format_string("n%04d", F.col("id") + 1).alias("dst"))
    assert {r.component for r in graph.connected_components(chain).collect()} == {"n0000"}
