"""Byte-level BPE without regular expressions: encode whole texts to token ids and back.

The split pattern of the public byte-level vocabularies,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

is a small automaton over classes of code points. Each code point stands for a function from the
automaton's state before it to the state after it; composing functions is associative, so a
block-wise prefix scan over whole arrays finds every boundary. The slices between boundaries are
merged pair by pair in rank order, equal ones once for many texts, because words repeat.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Code points with Unicode's White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000)

OTHER, LETTER, NUMBER, SPACE = range(4)

# Symbols of the automaton: a code point's class, with what follows it where that matters.
(S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_SPACES, S_JOINING, S_LONE) = range(8)
# States: the kind of slice that is open. JOIN: after a space that belongs to the next run.
# LEFT_1, LEFT_2: in a contraction with so many letters to come. DONE: the next slice must start.
(LETTERS, NUMBERS, OTHERS, SPACES, JOIN, LEFT_1, LEFT_2, DONE) = range(8)

#: For each symbol: the states in which it continues the open slice, with the state it leads to,
#: and the state after starting a slice of its own.
GRAMMAR = {
    S_LETTER: ({LETTERS: LETTERS, JOIN: LETTERS, LEFT_1: DONE, LEFT_2: LEFT_1}, LETTERS),
    S_NUMBER: ({NUMBERS: NUMBERS, JOIN: NUMBERS}, NUMBERS),
    S_OTHER: ({OTHERS: OTHERS, JOIN: OTHERS}, OTHERS),
    S_SHORT: ({OTHERS: OTHERS, JOIN: OTHERS}, LEFT_1),
    S_LONG: ({OTHERS: OTHERS, JOIN: OTHERS}, LEFT_2),
    S_SPACES: ({SPACES: SPACES}, SPACES),
    S_JOINING: ({}, JOIN),
    S_LONE: ({}, DONE),
}
N_STATES, N_SYMBOLS = 8, len(GRAMMAR)


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that ``tiktoken`` has.

    An encoding whose only tokens are single bytes gives back just what its pattern matches.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = np.r_[:0xD800, 0xE000:sys.maxunicode + 1].astype("<u4").tobytes().decode("utf-32-le")
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found = tiktoken.Encoding(members, pat_str=members, mergeable_ranks={bytes([b]): b for b in range(256)},
                                  special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = kind
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def _table(values: np.ndarray, width: int) -> bytes:
    """A table for looking up ``row * width + column`` in whole arrays of bytes."""
    table = np.zeros((256 // width, width), np.uint8)
    table[:values.shape[0], :values.shape[1]] = values
    return table.tobytes()


def _look_up(table: bytes, index: np.ndarray) -> np.ndarray:
    return np.frombuffer(index.tobytes().translate(table), np.uint8).reshape(index.shape)


@lru_cache(maxsize=1)
def transition_functions() -> tuple[bytes, bytes, bytes, np.ndarray, bytes]:
    """The functions that sequences of symbols can make, numbered from 0, the identity.

    Returns four look-up tables and the functions' values: the function of each symbol (symbols at
    a text's start follow the others and forget the state before), the composition of two functions,
    a function's value at a state, and whether a slice starts at a state and symbol.
    """
    def after(symbol: int, state: int) -> int:
        goes_on, fresh = GRAMMAR[symbol]
        return goes_on.get(state, fresh)

    single = [tuple(after(x, s) for s in range(N_STATES)) for x in range(N_SYMBOLS)]
    single += [(after(x, DONE),) * N_STATES for x in range(N_SYMBOLS)]
    known = {tuple(range(N_STATES)): 0}
    waiting = [*known]
    while waiting:
        f = waiting.pop()
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(known)
                waiting.append(both)
    assert len(known) <= 16, "two functions must fit in one byte"
    values = np.array(list(known), np.uint8)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    starts = np.array([[s not in GRAMMAR[x][0] for x in range(N_SYMBOLS)] for s in range(N_STATES)], np.uint8)
    return (_table(np.array([[known[f] for f in single]], np.uint8), 16), _table(compose, 16),
            _table(values, N_STATES), values, _table(starts, N_SYMBOLS))


def states_before(functions: np.ndarray) -> np.ndarray:
    """The automaton's state before each position, by a prefix scan in two levels.

    Positions are laid out in columns of equal length. All columns are scanned at once, row by
    row; then each column's entry state follows from the columns before it.
    """
    _, compose, value_at, values, _ = transition_functions()
    n = len(functions)
    length = max(1, min(256, int(n ** 0.5)))
    columns = -(-n // length)
    grid = np.zeros(columns * length, np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(columns, length).T)
    for row in range(1, length):
        grid[row] = _look_up(compose, grid[row - 1] * np.uint8(16) + grid[row])
    entry, state = np.empty(columns, np.uint8), DONE
    steps = values[grid[-1]].tolist()
    for column in range(columns):
        entry[column] = state
        state = steps[column][state]
    before = np.empty((length, columns), np.uint8)
    before[0] = entry
    before[1:] = _look_up(value_at, grid[:-1] * np.uint8(N_STATES) + entry)
    return before.T.reshape(-1)[:n]


def slice_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where slices start in texts that lie one after the other in ``text``; ``ends``: of each text, none empty."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    n = len(points)
    kinds = np.append(code_point_classes()[points], np.uint8(OTHER))
    last = ends - 1
    follows = kinds[1:].copy()  # the class of the next code point in the same text
    follows[last] = SPACE  # white space at the end of a text is one slice, as before more white space
    symbols = _look_up(_table(np.array([[S_OTHER, S_LETTER, S_NUMBER, S_SPACES]], np.uint8), 4), kinds[:n]).copy()
    before_word = np.flatnonzero((kinds[:n] == SPACE) & (follows != SPACE))
    symbols[before_word] = np.where(points[before_word] == 0x20, S_JOINING, S_LONE)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        text_end = ends[np.searchsorted(ends, quotes, side="right")]
        ahead = np.append(points, [0, 0])
        one = np.where(quotes + 1 < text_end, ahead[quotes + 1], 0)
        two = np.where(quotes + 2 < text_end, ahead[quotes + 2], 0)
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
        for a, b in ("re", "ve", "ll"):
            symbols[quotes[(one == ord(a)) & (two == ord(b))]] = S_LONG
    of_symbol, _, _, _, starts = transition_functions()
    first = np.concatenate([[0], ends[:-1]])
    anew = symbols.copy()
    anew[first] += N_SYMBOLS
    begins = _look_up(starts, states_before(_look_up(of_symbol, anew)) * np.uint8(N_SYMBOLS) + symbols).copy()
    begins[first] = 1
    return np.flatnonzero(begins.view(bool))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Merges slices of text, in UTF-8, to token ids.

    ``tiktoken`` merges the pairs of many slices in one call, under a pattern that takes each slice whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merge = self._merging(r"[^\x00]+|\x00")

    def _merging(self, pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("slices", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def merge_alone(self) -> Callable[[str], list[int]]:
        """For slices with the character that otherwise stands between slices."""
        return self._merging(r"(?s).+")

    def _merged(self, slices: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joined = b"\x00".join(slices)
        if joined.count(0) >= len(slices):
            parts = [self.merge_alone(piece.decode("utf-8", "surrogatepass")) for piece in slices]
            counts = np.array([len(part) for part in parts], np.int64)
            return np.fromiter(chain.from_iterable(parts), np.int64), np.cumsum(counts) - counts, counts
        ids = np.array(self.merge(joined.decode("utf-8", "surrogatepass")), np.int64)
        ends = np.append(np.flatnonzero(ids == self.ranks[b"\x00"]), len(ids))
        places = np.append(0, ends[:-1] + 1)
        return ids, places, ends - places

    def of(self, slices: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array with the ids of these slices, where those of each slice start in it, and how many they are."""
        ids = np.fromiter(map(self.ranks.get, slices, repeat(-1)), np.int64, len(slices))  # many slices are one token
        places, counts = np.arange(len(slices)), np.ones(len(slices), np.int64)
        longer = np.flatnonzero(ids < 0)
        if len(longer):
            more, places[longer], counts[longer] = self._merged([slices[i] for i in longer.tolist()])
            places[longer] += len(ids)
            ids = np.append(ids, more)
        return ids.astype("<u4"), places, counts


def _runs(values: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after the other, each from its place on."""
    shift = places - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class Encoder:
    """Encodes and decodes texts by the ranks in a file."""

    #: Texts are cut into slices together up to so many code points.
    TOGETHER = 1 << 20

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.merges = Merges(self.ranks)
        by_id = {i: token for token, i in self.ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: Iterable[tuple[object, str]]) -> Iterator[tuple[object, bytes]]:
        """For each key and text the key and the packed token ids, in the same order."""
        waiting, size = [], 0
        for key, text in texts:
            waiting.append((key, text))
            size += len(text)
            if size >= self.TOGETHER:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[tuple[object, str]]) -> Iterator[tuple[object, bytes]]:
        joined = "".join(text for _, text in texts)
        if not joined:
            yield from ((key, b"") for key, _ in texts)
            return
        ends = np.cumsum([len(text) for _, text in texts])
        starts = slice_starts(joined, np.unique(ends[ends > 0]))
        ids, upto = self._merge_slices(joined.encode("utf-8", "surrogatepass"), starts)
        edges = upto[np.searchsorted(starts, ends)].tolist()
        for (key, _), start, end in zip(texts, [0, *edges], edges):
            yield key, ids[start:end].tobytes()

    def _merge_slices(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all slices, and how many there are before each slice and at the end; equal slices are merged once."""
        characters = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        edges = np.append(characters[starts], len(data)).astype(np.int64)
        slices = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        ids, places, counts = self.merges.of(slices.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = slices.indices.to_numpy()
        return _runs(ids, places[which], counts[which]), np.append(0, np.cumsum(counts[which]))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte of the text at which each token ends."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        return _runs(self.token_bytes, self.places[ids], self.lengths[ids]).tobytes()

    def decode_span(self, ids: np.ndarray, ends: np.ndarray, start: int, stop: int) -> bytes:
        """The bytes from ``start`` to ``stop`` of a text, from the tokens that cover them."""
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        begin = int(ends[first - 1]) if first else 0
        return self.decode(ids[first:last + 1])[start - begin:stop - begin]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(path)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, with offsets, and the bytes that the ids decode to.

    Returns ``id_col``, ``n_tokens``, ``ids`` and ``token_ends`` (little-endian unsigned 32-bit
    integers; the byte at which each token ends) and ``decoded`` (UTF-8). A null text counts as
    empty and has no tokens. Repeated rows stay repeated; other columns are dropped. Each task
    needs the file ``ranks_path``.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        encoder = encoder_of(ranks_path)
        for key, packed in encoder.encode((key, text or "") for key, text in incoming):
            ids = np.frombuffer(packed, "<u4")
            yield key, len(ids), packed, encoder.offsets(ids).astype("<u4").tobytes(), encoder.decode(ids)

    kept = docs.select(F.col(id_col), F.col(text_col))
    id_type = kept.schema[id_col].dataType.simpleString()
    return map_rows(kept, rows, f"`{id_col}` {id_type}, n_tokens long, ids binary, token_ends binary, decoded binary")


def token_ids(docs: DataFrame, ranks_path: str, dtype: str = "<u4", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the token ids of every whole text: ``id_col`` and ``ids``, packed as integers of type ``dtype``.

    They are those of :func:`encode_documents`, which treats null texts and repeated rows alike.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for key, packed in encoder_of(ranks_path).encode((key, text or "") for key, text in incoming):
            yield key, np.frombuffer(packed, "<u4").astype(dtype).tobytes()

    kept = docs.select(F.col(id_col), F.col(text_col))
    return map_rows(kept, rows, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, ids binary")


def token_digests(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    A training run keeps these to prove later that its token shards still hold the same texts.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = encode_documents(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
