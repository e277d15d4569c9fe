"""Identifier merge graphs: whole-chain resolution, cycles and clusters.

Retired ids point to the id they were merged into. Chains (C -> B -> A), cycles (A <-> B) and
conflicting targets all occur in real lifecycles. These operators are iterative Spark jobs:
each round is a join of a node table with itself, and each round's state is checkpointed into
the session's checkpoint folder so lineage stays one round deep. Round counts grow with the
logarithm of chain lengths (pointer doubling) or with the length of the longest path (label
propagation), never with the number of ids.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.functions.codes import STATUS_RETIRED, normalize_status
from unirecord.functions.text import is_blank
from unirecord.operators import components
from unirecord.session import cut_lineage


def merge_edges(lifecycle: DataFrame, id_col: str = "ipp", status_col: str = "statut",
                principal_col: str = "ipp_principal") -> DataFrame:
    """Distinct (src, dst) merge edges: retired rows whose trimmed principal is usable.

    A principal that is null, empty or ``NULL`` in any case after trimming gives no edge.
    """
    principal = F.col(principal_col)
    retired = normalize_status(status_col) == STATUS_RETIRED
    return (lifecycle.where(retired & ~is_blank(principal) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("src"), F.trim(principal).alias("dst")).distinct())


def _double_pointers(nxt: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Follow a functional graph ``nxt(v, j)`` (one successor per node) to its end in few rounds.

    Pointer doubling J <- J o J, where nodes outside ``v`` (terminals) are fixed points. The
    image of J inside the node set shrinks until J permutes it; at that point the image is
    exactly the set of nodes on cycles. Returns the pointers of every round, whose steps are 1, 2, 4
    and so on, and the nodes on cycles. In the last round all other nodes point to their terminal or
    to a node on a cycle.
    """
    state = cut_lineage(nxt.select("v", "j"))
    rounds = [state]
    size = state.join(state.select(F.col("v").alias("j")), "j", "left_semi").select("j").distinct().count()
    for _ in itertools.count():
        nxt_state = state.alias("a").join(state.alias("b"), F.col("a.j") == F.col("b.v"), "left").select(
            F.col("a.v").alias("v"), F.coalesce(F.col("b.j"), F.col("a.j")).alias("j"))
        state = cut_lineage(nxt_state)
        rounds.append(state)
        image = state.join(state.select(F.col("v").alias("j")), "j", "left_semi").select("j").distinct()
        new_size = image.count()
        if new_size == size:
            return rounds, cut_lineage(image.select(F.col("j").alias("v")))
        size = new_size


def _cycle_nodes(nxt: DataFrame) -> DataFrame:
    """Nodes on cycles of a functional graph ``nxt(v, j)``."""
    return _double_pointers(nxt)[1]


def _cycle_min(cycle_next: DataFrame) -> DataFrame:
    """For nodes on cycles (``v``, successor ``j``): the smallest id on the cycle and its size.

    Window minimums double in length each round; when no minimum changes, every window holds
    the cycle's smallest id.
    """
    state = cut_lineage(cycle_next.select("v", "j", F.col("v").alias("m")))
    for _ in itertools.count():
        b = state.select(F.col("v").alias("bv"), F.col("j").alias("bj"), F.col("m").alias("bm"))
        joined = state.join(b, state["j"] == b["bv"])
        new = joined.select("v", F.col("bj").alias("j"), F.least("m", "bm").alias("m"),
                            (F.col("bm") < F.col("m")).alias("changed"))
        new = cut_lineage(new)
        if new.where("changed").limit(1).count() == 0:
            out = new.select("v", F.col("m").alias("cycle_id"))
            sizes = out.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_size"))
            return out.join(sizes, "cycle_id")
        state = new.drop("changed")


def _distance_to(nxt: DataFrame, absorbing: DataFrame) -> DataFrame:
    """For each node ``v`` of ``nxt(v, j)``: the first absorbing node ``e`` on its path and the
    number of edges ``d`` to it. Nodes that are not keys of ``nxt`` absorb too.

    Pointer doubling: (j, d) <- (J(j), d + D(j)) until every pointer rests on an absorbing node.
    """
    absorbing_keys = absorbing.select(F.col("v").alias("av"), F.lit(True).alias("absorbed"))
    walkers = nxt.join(absorbing_keys, nxt["v"] == absorbing_keys["av"], "left_anti")
    state = cut_lineage(walkers.select("v", "j", F.lit(1).alias("d")))
    for _ in itertools.count():
        b = state.select(F.col("v").alias("bv"), F.col("j").alias("bj"), F.col("d").alias("bd"))
        joined = state.join(b, state["j"] == b["bv"], "left")
        new = cut_lineage(joined.select(
            "v", F.coalesce("bj", "j").alias("j"), (F.col("d") + F.coalesce("bd", F.lit(0))).alias("d"),
            F.col("bv").isNotNull().alias("moved")))
        if new.where("moved").limit(1).count() == 0:
            return new.select("v", F.col("j").alias("e"), "d")
        state = new.drop("moved")


def resolve_chains(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole-chain resolution of ``ids`` (column ``ipp``) over merge ``edges`` (src, dst).

    From each id, repeatedly follow the edge to the smallest target until an id with no edge:
    that is ``final_ipp`` and ``hops`` counts the edges followed. A walk that revisits an id
    ends on a cycle: ``final_ipp`` is the cycle's smallest id, ``in_cycle`` is true and ``hops``
    counts edges up to the first repeat. ``conflict`` marks ids with several distinct targets.
    """
    out_edges = edges.groupBy(F.col("src").alias("v")).agg(
        F.min("dst").alias("j"), F.count_distinct("dst").alias("targets"))
    out_edges = cut_lineage(out_edges)
    nxt = out_edges.select("v", "j")

    cycles = _cycle_nodes(nxt)
    cycle_info = _cycle_min(nxt.join(cycles, "v", "left_semi"))
    walks = _distance_to(nxt, cycles)

    cyc = cycle_info.select(F.col("v").alias("cv"), "cycle_id", "cycle_size")
    walk_end = walks.join(cyc, walks["e"] == cyc["cv"], "left").select(
        "v", F.coalesce("cycle_id", "e").alias("final_ipp"),
        (F.col("d") + F.coalesce("cycle_size", F.lit(0))).alias("hops"),
        F.col("cycle_id").isNotNull().alias("in_cycle"))
    on_cycle = cycle_info.select("v", F.col("cycle_id").alias("final_ipp"),
                                 F.col("cycle_size").alias("hops"), F.lit(True).alias("in_cycle"))
    resolved = walk_end.unionByName(on_cycle)

    r = resolved.alias("r")
    o = out_edges.select(F.col("v").alias("ov"), "targets").alias("o")
    joined = (ids.join(r, ids["ipp"] == F.col("r.v"), "left")
              .join(o, ids["ipp"] == F.col("o.ov"), "left"))
    return joined.select(
        ids["ipp"],
        F.coalesce(F.col("r.final_ipp"), ids["ipp"]).alias("final_ipp"),
        F.coalesce(F.col("r.hops"), F.lit(0)).cast("int").alias("hops"),
        F.coalesce(F.col("r.in_cycle"), F.lit(False)).alias("in_cycle"),
        (F.coalesce(F.col("o.targets"), F.lit(0)) >= 2).alias("conflict"),
    )


def _trim_acyclic(edges: DataFrame) -> DataFrame:
    """Drop edges touching nodes with no incoming or no outgoing edge, until none is left to drop.

    Such nodes cannot lie on a cycle; what remains is usually a small set of cycle candidates.
    """
    current = cut_lineage(edges.select("src", "dst"))
    n = current.count()
    for _ in itertools.count():
        has_in = current.select(F.col("dst").alias("node")).distinct()
        has_out = current.select(F.col("src").alias("node")).distinct()
        kept = (current.join(has_in, current["src"] == has_in["node"], "left_semi")
                .join(has_out, current["dst"] == has_out["node"], "left_semi"))
        kept = cut_lineage(kept)
        m = kept.count()
        if m == n:
            return kept
        current, n = kept, m


def _coloured(edges: DataFrame) -> DataFrame:
    """``v``, ``c``: ids on cycles of a directed graph, with one id of their strongly connected set.

    Forward-backward colouring: propagate the smallest reaching id forward; each id whose
    colour is itself is a root, and the ids of its colour that reach it backwards form its
    strongly connected set. Found sets are removed and the rest is coloured again. Rounds grow with
    the longest path, so this serves graphs that :func:`_cycle_members` can't shorten.
    """
    remaining = _trim_acyclic(edges)
    found = remaining.select(F.col("src").alias("v"), F.col("src").alias("c")).limit(0)
    while remaining.limit(1).count() > 0:
        nodes = remaining.select(F.col("src").alias("v")).union(remaining.select(F.col("dst").alias("v"))).distinct()
        color = cut_lineage(nodes.select("v", F.col("v").alias("c")))
        for _ in itertools.count():
            pushed = (remaining.join(color, remaining["src"] == color["v"])
                      .groupBy(F.col("dst").alias("v")).agg(F.min("c").alias("pc")))
            new = color.join(pushed, "v", "left").select(
                "v", F.least("c", F.coalesce("pc", "c")).alias("c"), (F.col("pc") < F.col("c")).alias("changed"))
            new = cut_lineage(new)
            if new.where("changed").limit(1).count() == 0:
                color = new.drop("changed")
                break
            color = new.drop("changed")
        colored = (remaining.join(color.select(F.col("v").alias("src"), F.col("c").alias("cs")), "src")
                   .join(color.select(F.col("v").alias("dst"), F.col("c").alias("cd")), "dst")
                   .where(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("c")))
        colored = cut_lineage(colored)
        reached = cut_lineage(color.where(F.col("v") == F.col("c")).select("v", "c"))
        for _ in itertools.count():
            back = (colored.join(reached.select(F.col("v").alias("dst")), "dst")
                    .select(F.col("src").alias("v"), "c").distinct())
            grown = back.join(reached, "v", "left_anti")
            grown = cut_lineage(grown)
            if grown.limit(1).count() == 0:
                break
            reached = cut_lineage(reached.unionByName(grown).distinct())
        found = cut_lineage(found.unionByName(reached))
        done = reached.select("v")
        remaining = cut_lineage(
            remaining.join(done, remaining["src"] == done["v"], "left_anti")
            .join(done, remaining["dst"] == done["v"], "left_anti"))
    alone = found.groupBy("c").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("c")
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v"))
    return found.join(alone, "c", "left_anti").select("v", "c").unionByName(
        found.join(alone, "c", "left_semi").join(loops, "v", "left_semi"))


def _cycle_members(edges: DataFrame) -> DataFrame:
    """``v``, ``c``: ids on cycles of a directed graph of distinct edges, with one id of their strongly connected set.

    Most ids have a single target. Pointer doubling finds the cycles among them, and lets each edge of the
    other ids lead straight to the next id with several targets, or nowhere. The few ids with several targets
    form a smaller graph, which is solved the same way. Its cycles then mark the ids that they pass through.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    targets = edges.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("j"), F.count(F.lit(1)).alias("n"))
    single = cut_lineage(targets.where("n = 1").select("v", "j"))
    if single.limit(1).count() == 0:
        return _coloured(edges)
    pointers, closed = _double_pointers(single)
    found = _cycle_min(single.join(closed, "v", "left_semi")).select("v", F.col("cycle_id").alias("c"))
    forks = edges.join(single.select(F.col("v").alias("src")), "src", "left_anti")
    if forks.limit(1).count() == 0:
        return found
    ends = pointers[-1].select(F.col("v").alias("dst"), F.col("j").alias("end"))
    routes = forks.join(ends, "dst", "left").select("src", "dst", F.coalesce("end", "dst").alias("end"))
    routes = cut_lineage(routes.join(forks.select(F.col("src").alias("end")).distinct(), "end", "left_semi"))
    inner = cut_lineage(_cycle_members(routes.select("src", F.col("end").alias("dst")).distinct()))
    passed = routes.join(inner.toDF("src", "c"), "src").join(inner.toDF("end", "c"), ["end", "c"]).select(F.col("dst").alias("v"), "c")
    passed = cut_lineage(passed.unionByName(inner).distinct())
    if passed.limit(1).count() > 0:
        for step in reversed(pointers):  # steps of every length up to the longest path
            further = passed.join(step, "v").select(F.col("j").alias("v"), "c")
            passed = cut_lineage(passed.unionByName(further).distinct())
    return found.unionByName(passed)


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Ids on cycles of a directed graph: ``ipp``, ``cycle_id`` (smallest id of its strongly
    connected set) and ``cycle_size``. Self-loops are cycles of size 1.

    Rounds grow with the logarithm of chain lengths. Only runs of ids that each have several targets,
    all of them leading to further such ids, take a round or more for each id.
    """
    members = cut_lineage(_cycle_members(edges.distinct()))
    sets = members.groupBy("c").agg(F.min("v").alias("cycle_id"), F.count(F.lit(1)).cast("int").alias("cycle_size"))
    return members.join(sets, "c").select(F.col("v").alias("ipp"), "cycle_id", "cycle_size")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected clusters: ``node``, ``cluster_id`` (smallest id connected to it), ``cluster_size``."""
    linked = cut_lineage(components.connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    every = nodes.select("node").union(linked.select("node")).distinct()
    assigned = every.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("cluster_id"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("node", "cluster_id", "cluster_size")
