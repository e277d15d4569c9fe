"""Graph, period-overlap and linkage operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random


from unirecord.operators import idgraph as G
from unirecord.operators.linkage import pattern_counts, subset_agreement_counts
from unirecord.operators.periods import count_overlapping_pairs


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def _walk(edges, start):
    nxt = {}
    for s, d in edges:
        nxt[s] = min(d, nxt.get(s, d))
    path, cur = [start], start
    while cur in nxt:
        cur = nxt[cur]
        if cur in path:
            cyc = path[path.index(cur):]
            return min(cyc), len(path), True
        path.append(cur)
    return cur, len(path) - 1, False


def _graph_cases():
    rnd = random.Random(7)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]          # a 40-hop chain
    cycles = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("t1", "x1"), ("t0", "t1"), ("s", "s"),
              ("p", "q"), ("q", "p"), ("c", "z9"), ("c", "a0"), ("a0", "b0")]
    rand = [(f"r{rnd.randrange(60)}", f"r{rnd.randrange(60)}") for _ in range(70)]
    return [chain, cycles, rand]


def test_resolve_chains_matches_walk(spark):
    for pairs in _graph_cases():
        ids = sorted({s for s, _ in pairs} | {d for _, d in pairs} | {"lonely"})
        got = G.resolve_chains(_edges(spark, pairs), spark.createDataFrame([(i,) for i in ids], "ipp string"))
        got = {r.ipp: (r.final_ipp, r.hops, r.in_cycle, r.conflict) for r in got.collect()}
        for i in ids:
            final, hops, cyc = _walk(pairs, i)
            conflict = len({d for s, d in pairs if s == i}) >= 2
            assert got[i] == (final, hops, cyc, conflict), i


def _sccs(pairs):
    nodes = {s for s, _ in pairs} | {d for _, d in pairs}
    adj = {n: set() for n in nodes}
    for s, d in pairs:
        adj[s].add(d)

    def reach(a):
        seen, stack = set(), [a]
        while stack:
            for b in adj[stack.pop()]:
                if b not in seen:
                    seen.add(b)
                    stack.append(b)
        return seen

    r = {n: reach(n) for n in nodes}
    out = {}
    for n in nodes:
        if n in r[n]:
            comp = {m for m in nodes if m in r[n] and n in r[m]} | {n}
            out[n] = (min(comp), len(comp))
    return out


def test_strongly_connected_matches_reachability(spark):
    for pairs in _graph_cases():
        got = {r.ipp: (r.cycle_id, r.cycle_size) for r in G.strongly_connected(_edges(spark, pairs)).collect()}
        assert got == _sccs(pairs)


def test_cycles_through_ids_with_several_targets(spark):
    rnd = random.Random(5)
    ring = [(f"k{i:02d}", f"k{(i + 1) % 30:02d}") for i in range(30)]
    forks = [("k03", "end"), ("k17", "k05"), ("k20", "out0"), ("out0", "out1"), ("in0", "k09"), ("in0", "in1"), ("in1", "k10")]
    dense = [(f"d{rnd.randrange(12)}", f"d{rnd.randrange(12)}") for _ in range(24)]
    for pairs in (ring + forks, ring + forks + [("e", "e"), ("e", "k01")], dense, ring[:-1] + forks[:1], []):
        got = G.strongly_connected(_edges(spark, pairs + pairs[:3])).collect()
        assert len(got) == len({r.ipp for r in got})
        assert {r.ipp: (r.cycle_id, r.cycle_size) for r in got} == _sccs(pairs)


def test_cycles_behind_a_long_chain_take_few_rounds(spark, monkeypatch):
    written = []
    cut = G.cut_lineage
    monkeypatch.setattr(G, "cut_lineage", lambda df: written.append(1) or cut(df))
    chain = [(f"m{i:04d}", f"m{i + 1:04d}") for i in range(1000)] + [("m1000", "x"), ("x", "m1000")]
    got = {r.ipp: (r.cycle_id, r.cycle_size) for r in G.strongly_connected(_edges(spark, chain)).collect()}
    assert got == {"m1000": ("m1000", 2), "x": ("m1000", 2)}
    assert len(written) < 30


def test_connected_components_matches_union_find(spark):
    for pairs in _graph_cases():
        nodes = sorted({s for s, _ in pairs} | {d for _, d in pairs} | {"iso"})
        parent = {n: n for n in nodes}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for s, d in pairs:
            parent[find(s)] = find(d)
        groups = {}
        for n in nodes:
            groups.setdefault(find(n), []).append(n)
        want = {n: (min(g), len(g)) for g in groups.values() for n in g}
        node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
        got = {r.node: (r.cluster_id, r.cluster_size) for r in G.connected_components(node_df, _edges(spark, pairs)).collect()}
        assert got == want


def test_overlap_counts_match_all_pairs(spark):
    rnd = random.Random(3)
    rows = []
    for k in ["a", "b", None]:
        for _ in range(25):
            s = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(400))
            e = None if rnd.random() < 0.3 else s + dt.timedelta(days=rnd.randrange(-60, 200))  # some inverted
            rows.append((k, s, e))
    # Keys with only open periods, a single period, or only inverted ones.
    rows += [("open", dt.date(2001, 1, 1), None), ("open", dt.date(2002, 1, 1), None), ("one", dt.date(2001, 1, 1), None),
             ("inv", dt.date(2001, 5, 1), dt.date(2001, 1, 1)), ("inv", dt.date(2001, 6, 1), dt.date(2001, 2, 1))]
    df = spark.createDataFrame(rows, "k string, start date, end date")
    got = {r.k: (r.periods, r.overlapping_pairs) for r in count_overlapping_pairs(df, "k").collect()}
    far = dt.date(9999, 12, 31)
    for k in ["a", "b", None, "open", "one", "inv"]:
        ps = [(s, e or far) for kk, s, e in rows if kk == k]
        pairs = sum(1 for (s1, e1), (s2, e2) in itertools.combinations(ps, 2) if s1 <= e2 and s2 <= e1)
        assert got[k] == (len(ps), pairs)


def test_linkage_pattern_counts_match_pair_enumeration(spark):
    rnd = random.Random(11)
    fields = ["f1", "f2", "f3"]
    rows = [tuple(rnd.choice(["x", "y", None]) for _ in fields) for _ in range(40)]
    df = spark.createDataFrame(rows, "f1 string, f2 string, f3 string")
    patterns = pattern_counts(subset_agreement_counts(df, fields), fields)
    want = {}
    for a, b in itertools.combinations(rows, 2):
        g = tuple(int(x is not None and x == y) for x, y in zip(a, b))
        want[g] = want.get(g, 0) + 1
    assert {g: c for g, c in patterns.items() if c} == want
