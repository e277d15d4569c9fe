"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks.

Memory for encoding a text grows with its length. Huge texts are therefore encoded in chunks that
overlap, each token with its offsets. Two neighbouring chunks are spliced at a *stable boundary* of
the overlap: white space with the same tokens, at the same offsets, on both sides in both chunks.
The tokenizers counted here never join text across white space, so what either side of such a
boundary becomes doesn't depend on the other side. Where an overlap has no stable boundary, it is
widened until it has one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 400
#: Marks that often end a word.
MARKS = ".,;:!?"
#: ASCII characters that are white space to every tokenizer.
WHITE = " \t\n\r\x0b\x0c"


class Token(NamedTuple):
    id: int
    start: int
    end: int


class Tokens(dict):
    """Number of tokens of each word, as the tokenizer gives them; keeps up to ``most`` words."""

    def __init__(self, path: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> int:
        if word.isalpha() and word.islower():  # plain letters go to the model as they are
            n = len(self.tokenizer.model.tokenize(word.decode()))
        else:
            text = word.decode("utf-8", "replace")
            core = text.rstrip(MARKS)
            first = core[:1].lower()
            if core != text and core[-1:].isalpha() and len(core[-1:].lower()) == 1:  # they share no token
                n = self[core.encode()] + self[text[len(core):].encode()]
            elif core == text and core[:1] != first and len(first) == 1 and core.isalpha():  # neither does case matter
                n = self[(first + core[1:]).encode()]
            else:
                n = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[word] = n
        return n

    def encode(self, text: str, shift: int = 0) -> list[Token]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [Token(i, a + shift, b + shift) for i, (a, b) in zip(found.ids, found.offsets)]


@lru_cache(maxsize=1)
def tokens_of(path: str) -> Tokens:
    """One cache for all tasks of a worker."""
    return Tokens(path)


def stable_boundary(text: str, left: list[Token], right: list[Token]) -> tuple[int, int] | None:
    """Index of the first token after a boundary that both chunks share, in each of them."""
    if not right:
        return None
    place = {t: i for i, t in enumerate(right)}
    for i in range(len(left) - 1, 0, -1):
        if left[i].start < right[0].start:
            break
        j = place.get(left[i])
        if j and right[j - 1] == left[i - 1] and any(c in WHITE for c in text[left[i - 1].end:left[i].start]):
            return i, j
    return None


def count_in_chunks(text: str, tokens: Tokens, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> tuple[int, int, int]:
    """Number of tokens, of chunks, and of times that an overlap had to be widened."""
    begin, end = 0, min(chunk, len(text))
    left, counted = tokens.encode(text[:end]), 0
    chunks, widened = 1, 0
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            to = min(len(text), max(start + chunk, end + width))
            right = tokens.encode(text[start:to], start)
            chunks += 1
            if start == begin:  # it holds all that the left one has, from a boundary known to be stable
                left = right
                break
            if cut := stable_boundary(text, left, right):
                counted += cut[0]
                begin, left = right[cut[1]].start, right[cut[1]:]
                break
            width *= 4
            widened += 1
        end = to
    return counted + len(left), chunks, widened


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Tokens of every whole text: ``id_col``, ``n_bytes``, ``n_tokens``, ``n_chunks``, ``n_widened``.

    Counts equal those of encoding each text at once, without added special tokens. Texts of up to
    ``chunk`` characters are one chunk; their words, between ASCII white space, are looked up in a
    cache of token counts. A null text counts as empty: no bytes, no tokens. Repeated rows stay
    repeated; other columns are dropped. Each task needs the file ``tokenizer_path``, a tokenizer
    that drops white space.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        tokens = tokens_of(tokenizer_path)
        for key, text in incoming:
            raw = (text or "").encode("utf-8", "replace")
            if len(raw) > chunk and len(text) > chunk:
                yield key, len(raw), *count_in_chunks(text, tokens, chunk, overlap)
            else:
                yield key, len(raw), sum(map(tokens.__getitem__, raw.split())), 1, 0

    kept = docs.select(F.col(id_col), F.col(text_col))
    id_type = kept.schema[id_col].dataType.simpleString()
    return map_rows(kept, rows, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, n_chunks long, n_widened long")


CONTEXT_TOKENS = 2048


def document_token_counts(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and whether it is too long for one training context."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_tokens(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
