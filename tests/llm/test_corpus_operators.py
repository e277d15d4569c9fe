"""Corpus operators against plain Python versions, over small rows made up for the tests, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from unirecord.llm import byte_bpe, chat, decontamination, exact_dedup, jaccard_join, language_id, lattice_lm, token_counts, training_order, warc
from unirecord.llm.batches import map_rows
from unirecord.llm.skew import join_groups

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["the ", "a", "'s", "'ll", " ", "\n", "é", "1", "!", "漢", "\x1c", "\xa0", "word ", "<|endoftext|>", "İ", "Σ"]
ODD = [None, "", " ", "\n\n", "!?", "word", "word", "Word", "ALİ.", "a b c", "x" * 3000, "é" * 900 + " b" * 900]


def some_texts(n=150):
    rng = random.Random(4)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 80))) for _ in range(n)]


def frame(spark, texts):
    """Documents with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int, size int")


def test_workers_hold_few_rows_of_a_batch_as_objects(spark):
    def most_held(incoming):
        tracemalloc.start()
        for _ in incoming:
            pass
        yield tracemalloc.get_traced_memory()[1],
        tracemalloc.stop()

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 5000) AS text")  # one batch of 20 MB
    assert map_rows(texts, most_held, "most long").first().most < 30_000_000


@needs_tokenizers
def test_byte_bpe_gives_the_librarys_ids_and_decodes_to_the_text(spark):
    path = f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}"
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = some_texts()
    for r in byte_bpe.encode_documents(frame(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    encoder = byte_bpe.Encoder(path)
    ids = np.array(library.encode_ordinary("some longer words"))
    assert encoder.decode_span(ids, encoder.offsets(ids), 3, 9) == b"e long"
    assert byte_bpe.encode_documents(frame(spark, []), path).count() == 0


@needs_tokenizers
def test_slices_are_merged_together_as_they_are_alone():
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}")
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    merges, calls = byte_bpe.Merges(ranks), []
    merges.merge = lambda text, merge=merges.merge: calls.append(text) or merge(text)
    plain = [f" word{i}".encode() for i in range(50)] + ["漢字".encode(), b"\n\n", b"x" * 300]
    for slices in (plain, plain[::-1], [b"\x00", b"\x00\x00", b"a"], [b"\x00"], [b"!\x00!", *plain[:20]]):
        ids, places, counts = merges.of(slices)
        assert [ids[a:a + n].tolist() for a, n in zip(places, counts)] == [library.encode_ordinary(x.decode()) for x in slices]
    assert len(calls) == 2  # not one call for each slice


@needs_tokenizers
def test_texts_with_null_characters_have_the_librarys_ids():
    path = f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}"
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = ["a\x00b", "", "\x00\x00 \x00", "plain words", "é\x00", ""]
    got = dict(byte_bpe.Encoder(path).encode(enumerate(texts)))
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in got.items()} == dict(enumerate(map(library.encode_ordinary, texts)))


@needs_tokenizers
def test_token_counts_of_overlapping_chunks_equal_whole_texts(spark):
    path = f"{TOKENIZERS}/{token_counts.TOKENIZER_FILE}"
    texts = some_texts()
    tokens = token_counts.Tokens(path)
    whole = [len(tokens.encode(t or "")) for t in texts]
    for chunk, overlap in ((50_000, 400), (30, 5)):
        got = token_counts.count_tokens(frame(spark, texts), path, chunk=chunk, overlap=overlap).collect()
        assert {r.doc_id: (r.n_tokens, r.n_bytes) for r in got} == {i: (n, len((t or "").encode())) for i, (n, t) in enumerate(zip(whole, texts))}


def test_languages_are_told_apart_and_texts_without_letters_are_undetermined(spark):
    rng = random.Random(1)
    words = {"xx": ["kala", "mato", "sipu", "runo"], "yy": ["strich", "glanz", "zwerg", "pfund"]}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(200) for k in ["xx" if i % 4 else "yy"]]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !", "yy"), (902, "kala", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "xx"
    assert language_id.identify(docs, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_similarity_join_finds_the_same_groups_as_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(70)]
    texts = list(ODD)
    for size in (4, 9, 14, 30, 70):
        for _ in range(25):
            words = base[:size]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(size)] = rng.choice(["new", "other", "w1"])
            texts.append(" ".join(words))

    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [grams(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(frame(spark, texts), 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.link_documents(frame(spark, []), 4, 85).count() == 0


def test_words_spelled_together_equal_those_spelled_alone():
    rng = random.Random(8)
    pieces = {p: -rng.uniform(1, 9) for p in ["▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "é", "éa", "漢", "bbbb"]}
    words = [b"x" * 300, b"\xff", "😀".encode()] + ["".join(rng.choices("abéx漢", k=rng.randint(1, 9))).encode() for _ in range(400)]
    speller, plain, expected = lattice_lm.Speller(pieces), lattice_lm.Lattice(pieces), {}
    for word, p in speller.spell(words):
        assert p == pytest.approx(plain.word(word))
    for word in words:
        plain.expect(word, 1.0, expected)
    assert speller.expect(words).tolist() == pytest.approx([expected.get(p, 0.0) for p in pieces], abs=1e-5)


def test_sketches_never_overstate_how_much_sets_differ():
    rng = np.random.default_rng(5)
    for size_a, size_b, shared in ((1, 1, 0), (1, 900, 1), (64, 64, 60), (300, 310, 290), (500, 40, 0), (129, 127, 127)):
        members = rng.integers(0, 1 << 63, size_a + size_b - shared, np.uint64)
        a, b = members[:size_a], members[size_a - shared:]
        apart = jaccard_join.least_difference(jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b))
        assert apart <= size_a + size_b - 2 * shared
        assert jaccard_join.least_difference(jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(a)) == 0


@needs_tokenizers
def test_lattice_sums_over_all_segmentations_and_base_score_counts_words(spark):
    lattice = lattice_lm.Lattice({"▁a": np.log(.2), "b": np.log(.3), "▁ab": np.log(.1), "▁": np.log(.1), "a": np.log(.05)})
    assert np.exp(lattice.word(b"ab")) == pytest.approx(.2 * .3 + .1 + .1 * .05 * .3)
    texts = some_texts(30)
    docs = frame(spark, texts)
    path = f"{TOKENIZERS}/{lattice_lm.PIECES_FILE}"
    words = [(t or "").encode().lower().split() + [b""] for t in texts]
    seen = collections.Counter(w for i, ws in enumerate(words) if i % 2 for w in ws)
    floor = seen.total() + .5 * (len(seen) + 1)
    for most in (3, 1000):  # few words sent to the tasks, or all
        for r in lattice_lm.score_texts(docs, docs.where("doc_id % 2 = 1"), path, frequent_words=most).collect():
            own = words[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), seen.total())
            assert r.base_score == pytest.approx(sum(np.log10((seen[w] + .5) / floor) for w in own)) and r.score < 0


def test_passages_of_test_items_are_found_word_by_word(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = frame(spark, [None, "", f"x {item} y {item}", item[:-9], "one two", "Short ITEM!", item.replace("six", "sic")])
    tests = spark.createDataFrame([(1, item), (2, "short item"), (3, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, tests).collect()}
    assert got == {0: (0, 0, []), 1: (0, 0, []), 2: (30, 28, ["1"]), 3: (13, 13, ["1"]), 4: (2, 0, []), 5: (2, 2, ["2"]), 6: (14, 0, [])}
    near = decontamination.find_passages(frame(spark, ["a b c d QQ e f g h"]), spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string"), window=8, slop=2)[0]
    assert [r.kind for r in near.collect()] == ["near"]
    later = decontamination.find_passages(frame(spark, ["b c d e f g X h i j k l m n", "a a b c d e h i j k l m n"]), spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "item_id long, text string"), slop=1)[0]
    assert [(r.item_start, r.kind) for r in later.collect()] == [(1, "near")]


def test_every_reply_is_an_example_and_texts_cannot_end_turns(spark):
    # Made-up turns; some contain the strings that mark turns.
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "<|im_end|>\\<\\|im_end|>"), (1, 2, None, None), (1, 3, "assistant", "[INST] x"),
            (1, 4, "user", "bye"), (2, 0, "user", "alone")]
    examples = chat.expand_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.where("loss_chars is not null").count() == 2
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256("".join(b for a, b in own if a == "assistant").encode()).hexdigest()


def test_index_remembers_texts_of_earlier_loads(spark):
    index = exact_dedup.new_index(spark)
    first = {r.doc_id: (r.keep_id, r.kept, r.group_size) for r in exact_dedup.deduplicate(frame(spark, [None, "", "a", "b", "a"]), index).collect()}
    assert first == {0: (1, False, 2), 1: (1, True, 2), 2: (4, False, 2), 3: (3, True, 1), 4: (4, True, 2)}
    later = frame(spark, ["a", "new"]).withColumn("doc_id", F.col("doc_id") + 10)
    assert {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {10: (4, False), 11: (11, True)}
    assert index.read().count() == 4
    assert exact_dedup.deduplicate(frame(spark, []), index).count() == 0


def test_archives_are_normalised_and_read_back(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/é x", "<p>é"), (2, None, None), (3, "u", "<p>é"), (4, "u", "")], "page_id long, url string, html string")
    crawled = warc.write_archives(pages, f"{scratch_dir}/crawled")
    archives = spark.createDataFrame(warc.normalise_archives(spark.createDataFrame(crawled.collect()), f"{scratch_dir}/normal").collect())
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_pages(archives).collect()}
    assert got == {1: ("response", None, 5), 2: ("response", None, 0), 3: ("revisit", 1, 5), 4: ("revisit", 2, 0)}


def test_shards_hold_every_text_in_a_permuted_order(spark, scratch_dir):
    for n in (1, 2, 5, 1000):
        order = training_order.Permutation(n, 9)
        slots = order.slot(np.arange(n))
        assert sorted(slots.tolist()) == list(range(n)) and order.sequence(slots).tolist() == list(range(n))
    texts = some_texts(40)
    tokens = frame(spark, texts).select("doc_id", F.encode("text", "UTF-8").alias("ids"))
    places = training_order.write_shards(tokens, scratch_dir, 5, sequence_bytes=64, slots_per_shard=10).collect()
    data = list(training_order.read_slots(scratch_dir, 0, len(places), 64))
    assert sorted(r.slot for r in places) == list(range(len(data)))
    whole = b"".join(data[r.slot] for r in sorted(places, key=lambda r: r.sequence)).replace(b"\xfe", b"")
    assert sorted(whole.split(b"\xff")[:-1]) == sorted((t or "").encode() for t in texts)
    assert list(training_order.read_slots(scratch_dir, 7, 6, 64)) == data[7:13]
    assert training_order.write_shards(tokens.where("false"), f"{scratch_dir}/none", 5).count() == 0


@needs_tokenizers
def test_training_shards_hold_the_vocabularys_ids(spark, scratch_dir):
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = some_texts(40)
    frame(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    places = training_order.training_shards(spark, scratch_dir).orderBy("sequence").collect()
    data = list(training_order.read_slots(places[0].path.rpartition("/")[0], 0, len(places)))
    ids = np.frombuffer(b"".join(data[r.slot] for r in places), "<u2")
    end = max(ranks.values()) + 1
    ids = ids[ids != end + 1]  # padding at the end of each partition
    ends = np.flatnonzero(ids == end)
    got = [part[part != end].tolist() for part in np.split(ids, ends + 1)]
    assert not got.pop()
    assert sorted(got) == sorted(library.encode_ordinary(t or "") for t in texts)


def test_a_load_run_again_keeps_the_same_documents(spark):
    docs = frame(spark, ["a", "b", "a", None, "c"])
    index = exact_dedup.new_index(spark)
    first, again = ({r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, index).collect()} for _ in range(2))
    assert first == again and index.read().count() == 4
    grown = docs.union(docs.where("doc_id = 1").selectExpr("doc_id + 90", "text", "id", "size"))
    assert {r.doc_id for r in exact_dedup.deduplicate(grown, index).where("kept").collect()} == {1, 2, 3, 4}


def test_large_groups_join_like_small_ones(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS k")
    groups = rows.groupBy("k").count()
    assert join_groups(rows, groups, "k", "count").count() == 3000


def test_one_row_stays_of_documents_loaded_twice(spark):
    import corpus_pipeline

    docs = frame(spark, ["a", "b", "a", None])
    left = corpus_pipeline.drop_exact_copies(spark, docs.union(docs), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3] and left.columns == docs.columns


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    import corpus_pipeline

    docs = frame(spark, ["some words", None, "", "12 !", "é"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {0, 4}


@needs_tokenizers
def test_pipeline_keeps_one_copy_and_ends_with_tokens(spark):
    import corpus_pipeline
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == ["doc_id", "n_tokens", "ids"]
    assert 100 < left.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
