"""Token ids from shared chunks against the tokenizers library, over texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from unirecord.llm import chunk_reuse

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
PARTS = ["the ", "a", "'s", "don't", " ", "  ", "\n", "\r\n", "\t", "é", "1", "!", ".,", "漢字", "\x1c", "\xa0", "\x85", "word ",
         "<|endoftext|>", "<|endoftext", "İ", "x.y"]
ODD = [None, "", " ", "\n\n", "!?", "a" * 5000, " " * 3000, "é" * 900 + " b" * 900, "same text " * 40, "same text " * 40]


def texts_of(n: int) -> list[str | None]:
    rng = random.Random(7)
    passage = "".join(rng.choices(PARTS, k=400))
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 90))) + passage * (i % 3 == 0) for i in range(n)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{TOKENIZERS}/{chunk_reuse.TOKENIZER_FILE}")


def expected(library, texts):
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return ids, [library.decode(i, skip_special_tokens=False) for i in ids]


@pytest.mark.parametrize("mean", [16, 64, 1024])
def test_repaired_joins_give_the_librarys_ids(library, mean):
    texts = texts_of(1500)
    encoder = chunk_reuse.ChunkEncoder(library_path(), mean)
    ids, decoded = expected(library, texts)
    for text, want, back in zip(texts, ids, decoded):
        got = np.frombuffer(encoder.encode(text or ""), "<u4")
        assert got.tolist() == want
        assert encoder.decode(got) == back == (text or "")


def library_path() -> str:
    return f"{TOKENIZERS}/{chunk_reuse.TOKENIZER_FILE}"


def test_a_passage_shared_by_documents_is_encoded_once():
    rng = random.Random(2)
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(2000))
    encoder = chunk_reuse.ChunkEncoder(library_path(), 256)
    encoder.encode("One beginning. " + passage)
    before = len(encoder.chunks)
    encoder.encode("Quite another start! " + passage)
    assert len(encoder.chunks) - before <= 2 and encoder.reused >= before - 2


def test_texts_longer_than_a_block_and_a_full_store_change_nothing(library, monkeypatch):
    monkeypatch.setattr(chunk_reuse, "BLOCK_CHARS", 1000)
    texts = ["".join(random.Random(i).choices(PARTS, k=20_000)) for i in range(2)]
    encoder = chunk_reuse.ChunkEncoder(library_path(), 64, most=5000)
    encoder.words.most = 50
    for text, want in zip(texts, expected(library, texts)[0]):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_documents_keep_their_rows_whatever_task_they_meet_in(spark, library):
    texts = texts_of(60)
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(8, texts[8], 1, 2), (None, "no id", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, _text int")
    got = chunk_reuse.encode_texts(docs, library_path()).collect()
    want = dict(enumerate(expected(library, texts)[0])) | {None: expected(library, ["no id"])[0][0]}
    assert len(got) == len(rows)
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == want[row.doc_id] and row.n_tokens == len(want[row.doc_id])
    assert chunk_reuse.encode_texts(docs.where("false"), library_path()).count() == 0
