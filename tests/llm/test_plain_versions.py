"""Corpus operators against the plainest versions of what they compute, and over empty and repeated rows.

All texts, pages and conversations are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from unirecord.llm import chat, decontamination, exact_dedup, lattice_lm, token_counts, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def frame(spark, texts):
    """Documents with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, 0, b"", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, digest binary, count int")


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)] + ["the"] * 25 + ["É", "x1"]
    items = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 5, 12, 13, 14, 20, 40)] + [None, "", "!?", "The the-THE"]
    items.append(items[3])  # an item that is asked twice
    texts = [None, "", "...", "the " * 30, ("filler " * 5000) + items[7]]
    for _ in range(60):
        item, noise = (rng.choice(items[:8]).split(), rng.choices(words, k=rng.randrange(40)))
        start = rng.randrange(len(item))
        texts.append(", ".join(noise + item[start:start + rng.randint(10, 40)]).upper() + " " + " ".join(noise))

    def words_of(text):
        folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    want = {}
    for doc_id, text in enumerate(texts):
        own, hit, found = words_of(text), set(), set()
        for item_id, item in enumerate(items):
            asked = words_of(item)
            size = min(13, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
        want[doc_id] = (len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(frame(spark, texts), tests).collect()}
    assert got == want
    assert decontamination.contamination(frame(spark, []), tests).count() == 0
    assert decontamination.contamination(frame(spark, texts), tests.limit(0)).where("n_hit > 0 OR contaminated").count() == 0


def test_exact_copies_equal_a_dictionary_of_texts(spark):
    rng = random.Random(2)
    texts = [rng.choice([None, "", " ", "a", "A", "é", "é", "x" * 200_000, f"t{rng.randrange(30)}"]) for _ in range(300)]
    last, size = {t or "": i for i, t in enumerate(texts)}, collections.Counter(t or "" for t in texts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_dedup.deduplicate(frame(spark, texts), exact_dedup.new_index(spark)).collect()}
    assert got == {i: (last[t or ""], size[t or ""], last[t or ""] == i, hashlib.sha256((t or "").encode()).digest()) for i, t in enumerate(texts)}


def test_archived_pages_equal_their_payloads(spark, scratch_dir):
    rng = random.Random(9)
    html = [rng.choice([None, "", "\r\n\r\n", "WARC/1.0\r\n\r\n", "é" * 70_000, f"<p>{rng.randrange(20)}"]) for _ in range(120)]
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", h, 0, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, records int, refers_to string").repartition(5)
    crawled = spark.createDataFrame(warc.write_archives(pages, f"{scratch_dir}/crawled").collect())
    archives = spark.createDataFrame(warc.normalise_archives(crawled, f"{scratch_dir}/normal").collect())
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    want = {}
    for i, h in enumerate(html):
        raw, again = (h or "").encode(), first[h or ""] != i
        want[i] = ("revisit" if again else "response", first[h or ""] if again else None, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_pages(archives).collect()}
    assert got == want
    assert warc.write_archives(pages.limit(0), f"{scratch_dir}/none").count() == 0


@needs_tokenizers
def test_scores_equal_sums_over_the_plain_lattice(spark):
    rng = random.Random(7)
    texts = [None, "", "new unseen words", "a\x1cb a"] + [" ".join(rng.choices(["a", "The", "river", "bank", "é", "zwölf"], k=9)) for _ in range(20)]
    docs, path = frame(spark, texts), f"{TOKENIZERS}/{lattice_lm.PIECES_FILE}"
    training = docs.where("doc_id > 3")
    words = [(t or "").encode().lower().split(b" ") if t else [] for t in texts]
    seen = collections.Counter(w for ws in words[4:] for w in ws)
    total, new = seen.total() + 20, (sum(n == 1 for n in seen.values()) + 1) / (seen.total() + 22)
    lattice = lattice_lm.Lattice(lattice_lm.fit_pieces(lattice_lm.count_words(training.select("text")), lattice_lm.vocabulary(path)))
    end = np.log10((1 - new) * 20 / total)
    for r in lattice_lm.score_texts(docs, training, path).collect():
        each = [np.log10((1 - new) * seen[w] / total + new * np.exp(lattice.word(w))) for w in words[r.doc_id]]
        assert r.score == pytest.approx(sum(each) + end, abs=1e-4)
    assert lattice_lm.score_texts(docs.limit(0), training, path).count() == 0


@needs_tokenizers
def test_repeated_rows_and_empty_tables_of_token_counts(spark):
    path = f"{TOKENIZERS}/{token_counts.TOKENIZER_FILE}"
    docs = frame(spark, ["two words", None])
    assert token_counts.count_tokens(docs.union(docs), path).count() == 4
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_empty_and_clashing_conversations(spark):
    rows = [(1, 0, "user", "hi", 5), (1, 1, "assistant", "yes", 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss_chars int")
    assert [r.n_turns for r in chat.read_back(chat.expand_turns(turns)).collect()] == [2]
    assert chat.read_back(chat.expand_turns(turns.limit(0))).count() == 0


@needs_tokenizers
def test_each_filtering_stage_keeps_clean_documents(spark, scratch_dir):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(60))
    passage = " ".join(f"answer{i}" for i in range(20))
    docs = frame(spark, [text, text + " more", "another clean text", None, "", passage, text.replace("word", "other") + " " + text[::-1]])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in near.collect()) == [0, 2, 3, 4, 5, 6] and near.columns == docs.columns
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 4, 6] and clean.columns == docs.columns
    tokens = {r.doc_id: (r.n_tokens, len(r.ids)) for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert tokens[3] == tokens[4] == (0, 0) and all(size == 4 * n for n, size in tokens.values())
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.drop_contaminated, corpus_pipeline.encode_texts):
        assert stage(spark, docs.where(F.lit(False)), scratch_dir).count() == 0
