"""Graph operators against brute-force computations on small graphs."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from golden import packets_df
from tracefold.operators.graph import connected_components, frame_edges, host_components, host_rank, host_triangles, pagerank


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_stars(spark):
    # A chain 1-2-...-40 (long diameter), two stars and an isolated self-link.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(205, 200), (200, 201)]
    edges += [(300, 300)]
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src long, dst long, frames long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e}
    assert got == union_find(nodes, [e for e in edges if e[0] != e[1]])


def brute_pagerank(nodes, w, d=0.85, rounds=500):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    for (u, v), c in w.items():
        if u != v:
            m[idx[v], idx[u]] += c
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (m @ share + dangling / n)
    return {node: r[i] for node, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    w = {(1, 2): 3, (2, 3): 1, (3, 1): 2, (3, 4): 5, (4, 4): 7, (5, 1): 1, (2, 1): 1}
    df = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src long, dst long, frames long")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    want = brute_pagerank({n for e in w for n in e}, w)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) / want[k] < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def row(trace, src, dst):
    cells = ["1.0", "60"] + [""] * 19 + [src, dst]
    return (trace, trace[:8], *cells)


def test_host_queries_skip_multi_and_invalid_cells(spark):
    # Made-up frames: two valid links, one multi-valued cell, one invalid address, a self-link.
    rows = [row("t", "10.0.0.1", "10.0.0.2"), row("t", "10.0.0.2", "10.0.0.3"), row("t", "10.0.0.2", "10.0.0.3"),
            row("t", "10.0.0.9,10.0.0.8", "10.0.0.1"), row("t", "300.0.0.1", "10.0.0.1"), row("t", "10.0.0.7", "10.0.0.7")]
    p = packets_df(spark, rows)
    comp = {r["address"]: (r["component"], r["size"]) for r in host_components(p).collect()}
    base = 167772160
    assert comp == {base + 1: (base + 1, 3), base + 2: (base + 1, 3), base + 3: (base + 1, 3), base + 7: (base + 7, 1)}
    rank = {r["address"]: r for r in host_rank(p).collect()}
    assert rank[base + 2]["out_frames"] == 2 and rank[base + 3]["in_frames"] == 2 and rank[base + 7]["out_frames"] == 0


def test_addresses_are_decoded_once_per_pair(spark):
    edges = frame_edges(packets_df(spark, [row("t", "10.0.0.1", "10.0.0.2")])).where("src != dst")
    below_first_count = edges._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]
    assert "split(" not in below_first_count and "RLIKE" not in below_first_count, below_first_count


def test_triangles_around_a_hub(spark):
    # Made-up links: host 0 talks to all others, some of which talk to each other.
    links = {(0, i) for i in range(1, 12)} | {(1, 2), (2, 3), (1, 3), (4, 5), (8, 9)}
    rows = [row("t", f"10.0.0.{a}", f"10.0.0.{b}") for a, b in links] + [row("t", "10.0.0.2", "10.0.0.1")]
    found = {r["address"] - 167772160: (r["peers"], r["triangles"]) for r in host_triangles(packets_df(spark, rows)).collect()}
    closed = [t for t in combinations(range(12), 3) if all(pair in links for pair in combinations(t, 2))]
    assert found == {h: (sum(h in link for link in links), sum(h in t for t in closed)) for h in range(12)}


def test_pagerank_needs_few_rounds_on_pairs_of_hosts(spark, monkeypatch):
    # Two hosts that answer each other swap their scores, which plain rounds damp slowly.
    w = {(1, 2): 1, (2, 1): 1, (3, 1): 1, (4, 5): 1, (5, 4): 1}
    df = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src long, dst long, frames long")
    rounds, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a: (rounds.append(1), checkpoint(self, *a))[1])
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    want = brute_pagerank({n for e in w for n in e}, w)
    assert all(abs(got[k] - want[k]) / want[k] < 1e-3 for k in want)
    assert len(rounds) < 25
