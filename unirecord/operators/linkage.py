"""Probabilistic record linkage without enumerating record pairs.

For fields f1..fF, the number of record pairs agreeing (both values present and equal) on every
field of a subset T is the sum of n(n-1)/2 over the groups of equal T-values. One ``cube``
computes it for all 2^F subsets in a single aggregation with map-side combining. Inverting
over the subset lattice gives the exact count of pairs per agreement pattern, and the
Fellegi-Sunter m and u probabilities are fitted by expectation-maximisation on those 2^F
counts alone. No pair of records is ever materialised, so a large group costs one row per
distinct value, not a quadratic number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subset_agreement_counts(df: DataFrame, fields: Sequence[str]) -> dict[frozenset, int]:
    """For every subset T of ``fields``: record pairs agreeing on all fields of T.

    Null values never agree. The empty subset gives all pairs.
    """
    fields = list(fields)
    nf = len(fields)
    grouped = df.cube(*fields).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # In grouping_id the first field is the highest bit; a set bit means "not grouped".
    null_in_grouped = F.lit(False)
    for i, f in enumerate(fields):
        bit = 1 << (nf - 1 - i)
        null_in_grouped = null_in_grouped | ((F.col("gid").bitwiseAND(bit) == 0) & F.col(f).isNull())
    pairs = (grouped.where(~null_in_grouped)
             .groupBy("gid").agg(F.sum(F.col("n").cast("decimal(19,0)") * (F.col("n") - 1).cast("decimal(19,0)")).alias("ordered_pairs")))
    out = {}
    for row in pairs.collect():
        gid = int(row["gid"])
        subset = frozenset(f for i, f in enumerate(fields) if not gid & (1 << (nf - 1 - i)))
        out[subset] = int(row["ordered_pairs"] or 0) // 2
    for r in range(nf + 1):
        for t in combinations(fields, r):
            out.setdefault(frozenset(t), 0)
    return out


def pattern_counts(agree: dict[frozenset, int], fields: Sequence[str]) -> dict[tuple, int]:
    """Exact number of pairs per agreement pattern (1 = agree) by inclusion-exclusion."""
    fields = list(fields)
    out = {}
    for r in range(len(fields) + 1):
        for s in combinations(fields, r):
            s = frozenset(s)
            total = 0
            rest = [f for f in fields if f not in s]
            for k in range(len(rest) + 1):
                for extra in combinations(rest, k):
                    total += (-1) ** k * agree[s | frozenset(extra)]
            out[tuple(int(f in s) for f in fields)] = total
    return out


#: Weight, in matches, of the prior belief that fields of a match agree as often as ``m_start`` says. So a field
#: that never agrees among the matches of one extract doesn't become an absolute veto, while many matches outweigh it.
PRIOR_MATCHES = 1.0
#: Fitting ends when no estimate changes by more than this.
TOLERANCE = 1e-8


def fit_fellegi_sunter(patterns: dict[tuple, int], u: Sequence[float], m_start: float = 0.9,
                       match_start: float = 1e-4) -> tuple[list[float], float]:
    """EM for the m probabilities and the match proportion until they settle, with u probabilities held fixed."""
    nf = len(u)
    m = [m_start] * nf
    lam = match_start
    total = float(sum(patterns.values()))
    eps = 1e-12
    change = 1.0
    while change > TOLERANCE:
        weighted = 0.0
        agree_w = [0.0] * nf
        for g, c in patterns.items():
            if c <= 0:
                continue
            pm = math.prod(m[i] if g[i] else 1 - m[i] for i in range(nf))
            pu = math.prod(u[i] if g[i] else 1 - u[i] for i in range(nf))
            num = lam * pm
            w = num / max(num + (1 - lam) * pu, eps)
            weighted += c * w
            for i in range(nf):
                if g[i]:
                    agree_w[i] += c * w
        before = [lam, *m]
        lam = min(max(weighted / total, eps), 1 - eps)
        m = [(agree + PRIOR_MATCHES * m_start) / (weighted + PRIOR_MATCHES) for agree in agree_w]
        change = max(abs(new - old) for new, old in zip([lam, *m], before))
    return m, lam


def linkage_weights(df: DataFrame, fields: Sequence[str]) -> list[dict]:
    """Per field: m and u probabilities and log2 agreement / disagreement weights."""
    agree = subset_agreement_counts(df, fields)
    all_pairs = agree[frozenset()]
    if all_pairs == 0:
        return []
    u = [min(max(agree[frozenset([f])] / all_pairs, 1e-12), 1 - 1e-12) for f in fields]
    m, lam = fit_fellegi_sunter(pattern_counts(agree, fields), u)
    return [
        {"field": f, "m_probability": m[i], "u_probability": u[i],
         "agreement_weight": math.log2(m[i] / u[i]), "disagreement_weight": math.log2((1 - m[i]) / (1 - u[i])),
         "match_proportion": lam, "pairs": all_pairs}
        for i, f in enumerate(fields)
    ]
