"""Ranked search against scoring every document by hand, over rows made up for the test."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from unirecord.llm import mask_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", "!?", "W1", "w1", "w1 W1 É é", "İ", "w2 " * 4000, "a\xa0b", "x_y", "w1 w2 w3", "w1 w2 w3"]


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERMS.findall(text or "")]


def plain_search(docs, items, top):
    counted = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc, counts in counted:
            long = 25 + 75 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * long))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def some_rows(seed, n, longest):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["É", "Zz"]
    return list(enumerate(ODD + [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(n)]))


@pytest.mark.parametrize("block,together", [(100_000, 4096), (40, 7)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, together):
    docs, items = some_rows(1, 400, 60), some_rows(2, 12, 70)
    items += [items[-1], (3, "a second text w5")]
    got = mask_search.search(
        spark.createDataFrame([(*row, 0, 0) for row in docs], "doc_id long, text string, n int, score int").repartition(5),
        spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, doc_id int"), top=6, block_terms=block)
    assert sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()), key=str) == plain_search(docs, items, 6)


def test_small_batches_and_wide_queries_give_the_same(spark, monkeypatch):
    docs, items = some_rows(3, 150, 40), some_rows(4, 5, 90)
    monkeypatch.setattr(mask_search, "PIECE_BYTES", 5)
    pieces = [[t.decode() for some in mask_search.terms_of(text) for t in some] for _, text in docs]
    assert pieces == [terms(text) for _, text in docs]


def test_masks_are_evaluated_only_as_long_as_they_can_win():
    import numpy as np

    rng = np.random.default_rng(5)
    parts = rng.integers(400, 600, (9, 5000)) * (rng.random((9, 5000)) < 0.3)
    weights = 2 ** np.arange(9)
    best = mask_search.Best(10)
    evaluated = mask_search.rank_columns(parts, weights, list(range(5000)), best)
    scores = weights @ parts
    assert [(-r[0], r[1][1]) for r in best.rows] == sorted(zip(scores.tolist(), range(5000)), key=lambda r: (-r[0], r[1]))[:10]
    assert evaluated < 2500


def test_empty_tables_and_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "two")], "item_id string, text string")
    assert mask_search.search(docs.where("false"), items).count() == mask_search.search(docs, items.where("false")).count() == 0
    assert [(r["rank"], r.doc_id, r.matched) for r in mask_search.search(docs, items).sort("rank").collect()] == [(1, 1, 1), (2, 1, 1)]
