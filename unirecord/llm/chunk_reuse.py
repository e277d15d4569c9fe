"""BPE token ids of whole texts, encoding passages that documents share only once.

Texts are cut into chunks where a rolling hash of the last characters has a given pattern, so equal
passages give equal chunks wherever they stand. Documents that share chunks are brought to the same
task, which encodes each distinct chunk once and takes it from a bounded store after that.

A cut can fall inside a word, where the tokens of the two chunks are not those of the whole text.
Each join is therefore encoded again, from the last place before it to the first place after it at
which a chunk's encoding and the whole text's are sure to agree: between a character and white space
that follows it. The split pattern of the byte-level vocabularies never joins those two, and looks no
further. A chunk without such a place belongs to the join as a whole, which then reaches into the
next chunk.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Mean length of a chunk, a power of two, and the number of characters that decide on a cut.
CHUNK_CHARS, WINDOW = 1024, 32
#: Texts are hashed in blocks of so many characters; a block's end is a cut, too.
BLOCK_CHARS = 1 << 20
MIXER = np.uint32(0x9E3779B1)

WHITE = r" \t\n\r"
FIRST_AGREED = re.compile(rf"\S(?=[{WHITE}])")
LAST_AGREED = re.compile(rf".*\S(?=[{WHITE}])", re.DOTALL)
#: Letters that every Unicode version has, so that no token reaches from one to a mark or space.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Parts between which a text's tokens never reach: words, the marks after them, and else all up to white space.
PARTS = re.compile(rf"[ \n]?[{LETTERS}]+(?=[ \n.,;:!?])|[.,;:!?]+(?=[ \n])|\s*\S+(?:[^\S{WHITE}]\s*\S*)*|\s+")
WORD = re.compile(f" ?[{LETTERS}]+")


def rolling_hashes(text: str) -> np.ndarray:
    """A hash of the ``WINDOW`` characters up to each character of the text."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4") * MIXER
    hashes ^= hashes >> np.uint32(15)
    factor, width = 0x01000193, 1
    while width < WINDOW:  # twice the width in each step
        wider = hashes.copy()
        wider[width:] += hashes[:-width] * np.uint32(factor)
        hashes, factor, width = wider, factor * factor & 0xFFFFFFFF, 2 * width
    return hashes


def chunk_ends(hashes: np.ndarray, mean: int) -> np.ndarray:
    """The places after which the text is cut."""
    return np.flatnonzero(hashes * MIXER < np.uint32((1 << 32) // mean)) + 1


def chunks_of(text: str, mean: int) -> Iterator[str]:
    for start in range(0, len(text), BLOCK_CHARS):
        block = text[start:start + BLOCK_CHARS]
        done = 0
        for end in chunk_ends(rolling_hashes(block), mean).tolist():
            if end - done >= mean // 16:  # repeated characters would cut everywhere
                yield block[done:end]
                done = end
        if done < len(block):
            yield block[done:]


def meeting_key(text: str, mean: int) -> int:
    """A number that texts have in common the more often, the more chunks they share: their least hash at a cut."""
    least = None
    for start in range(0, len(text), BLOCK_CHARS):
        hashes = rolling_hashes(text[start:start + BLOCK_CHARS])
        found = hashes[chunk_ends(hashes, mean) - 1]
        if len(found):
            least = min(int(found.min()), least if least is not None else 1 << 32)
    return least if least is not None else zlib.crc32(text.encode("utf-8", "surrogatepass"))


def spelling() -> dict[int, str]:
    """How vocabularies spell each byte: those visible in Latin-1 as themselves, the others in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token id."""
    byte_of = {c: b for b, c in spelling().items()}
    tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


class Words(dict):
    """Packed token ids of parts of texts, as the tokenizer gives them; keeps up to ``most`` short parts."""

    def __init__(self, tokenizer, most: int = 500_000, longest: int = 40):
        super().__init__()
        self.tokenizer, self.model, self.most, self.longest = tokenizer, tokenizer.model, most, longest
        self.spelling = spelling()

    def __missing__(self, part: str) -> bytes:
        if WORD.fullmatch(part):  # goes to the model as it is
            ids = [token.id for token in self.model.tokenize(part.encode().decode("latin-1").translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(part) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[part] = packed
        return packed


class ChunkEncoder:
    """Encodes texts by a tokenizer file and remembers chunks of up to ``most`` characters in all."""

    def __init__(self, path: str, mean: int = CHUNK_CHARS, most: int = 24_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.words, self.tokens = Words(tokenizer), token_bytes(tokenizer)
        self.mean, self.most = mean, most
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.held = self.reused = 0

    def encode_between(self, text: str) -> bytes:
        """Ids of a stretch of text at whose ends all encodings agree."""
        return b"".join(map(self.words.__getitem__, PARTS.findall(text)))

    def encode_chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """The text before the first agreed place, the ids from there to the last one, and the text after it."""
        if chunk in self.chunks:
            self.reused += 1
            return self.chunks[chunk]
        first, last = FIRST_AGREED.search(chunk), LAST_AGREED.match(chunk)
        made = first and (chunk[:first.end()], self.encode_between(chunk[first.end():last.end()]), chunk[last.end():])
        if len(chunk) <= 64 * self.mean:
            if self.held >= self.most:
                self.chunks.clear()
                self.held = 0
            self.chunks[chunk] = made
            self.held += len(chunk)
        return made

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        ids, joining = [], []
        for chunk in chunks_of(text, self.mean):
            made = self.encode_chunk(chunk)
            if made is None:
                joining.append(chunk)
                continue
            head, inner, tail = made
            ids += self.encode_between("".join(joining) + head), inner
            joining = [tail]
        ids.append(self.encode_between("".join(joining)))
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_of(path: str, mean: int) -> ChunkEncoder:
    """One encoder, with what it remembers, for all tasks of a worker."""
    return ChunkEncoder(path, mean)


def bring_together(docs: DataFrame, text_col: str, mean: int) -> DataFrame:
    """Move documents that share chunks to the same tasks.

    Adaptive execution splits the partition of a key that many documents have and joins small ones.
    """
    ship_package(docs.sparkSession.sparkContext)

    @F.pandas_udf("long")
    def key(texts: pd.Series) -> pd.Series:
        return pd.Series([meeting_key(t or "", mean) for t in texts], dtype="int64")

    return docs.withColumn("_meeting", key(text_col)).hint("rebalance", F.col("_meeting")).drop("_meeting")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    Special tokens are added nowhere; where a text holds their strings, they get the special token's id,
    as the tokenizers library does by default. A null text counts as empty and has no tokens. Repeated
    rows stay repeated, an empty table gives an empty one, and other columns are dropped. A task holds
    one text with its ids at a time; a run without any white space is encoded in one piece, which takes
    about a hundred bytes of memory for each of its characters. Each task reads ``tokenizer_path``.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        encoder = encoder_of(tokenizer_path, chunk_chars)
        for key, text in incoming:
            packed = encoder.encode(text or "")
            yield key, len(packed) // 4, packed, encoder.decode(np.frombuffer(packed, "<u4"))

    kept = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = kept.schema["_id"].dataType.simpleString()
    return map_rows(bring_together(kept, "_text", chunk_chars), rows,
                    f"`{id_col}` {id_type}, n_tokens long, ids binary, decoded string")


def shared_chunk_digests(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = encode_texts(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
