"""Probability of whole texts under a unigram model of subwords, over all segmentations.

The units are the pieces of an existing subword vocabulary and whole words of the training texts.
A text can be cut into units in many ways; its probability is the sum over all of them. Words are
independent of each other, so the sum is taken word by word with a forward recursion in log space.
The vocabulary file ranks its pieces. Their probabilities start from the ranks and are then fitted to
the training words by expectation maximisation.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows, map_texts
from unirecord.session import cut_lineage

PIECES_FILE = "piece_bpe_32k.model"
#: The most frequent words are sent to every task; all others are looked up in a join.
FREQUENT_WORDS = 200_000
ROUNDS = 3
#: Distinct words that are spelled together; of equal length, in blocks of so many characters at most.
WORDS_TOGETHER, BLOCK_CHARS = 50_000, 100_000
#: Longer words, and those of lengths that few words have, are spelled one by one.
LONG_WORD, FEW_WORDS = 64, 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACE = "▁"
END = b""  # no word is empty


@lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[str, float]:
    """Log probabilities of the file's pieces by their ranks; more likely the earlier a piece was made."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
    ranked = sorted(scores, key=lambda p: (-scores[p], p))
    weights = {p: 1 / (rank + 10) for rank, p in enumerate(ranked)}
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


class Lattice:
    """Sums over the segmentations of words into pieces, with probabilities as natural logarithms.

    A character that no piece has is spelled out in UTF-8 bytes, each with probability ``byte``.
    """

    def __init__(self, pieces: dict[str, float], byte: float = math.log(1e-3 / 256)):
        self.pieces, self.byte = pieces, byte
        self.longest = max(map(len, pieces), default=1)

    def arcs(self, text: str, end: int) -> Iterator[tuple[int, float]]:
        """Where pieces that end at ``end`` start, and their log probabilities."""
        get = self.pieces.get
        for start in range(max(0, end - self.longest), end):
            if (p := get(text[start:end])) is not None:
                yield start, p
            elif start == end - 1:
                yield start, self.byte * len(text[start].encode("utf-8", "replace"))

    def forward(self, text: str) -> list[float]:
        """For each prefix of ``text`` the log of the summed probability of its segmentations."""
        alpha, exp = [0.0], math.exp
        for end in range(1, len(text) + 1):
            found = [alpha[start] + p for start, p in self.arcs(text, end)]
            most = max(found)
            alpha.append(most if len(found) == 1 else most + math.log(sum([exp(x - most) for x in found])))
        return alpha

    def word(self, word: bytes) -> float:
        return self.forward(SPACE + word.decode("utf-8", "replace"))[-1]

    def expect(self, word: bytes, times: float, into: dict[str, float]) -> None:
        """Add to ``into`` how often each piece is expected in ``times`` occurrences of a word."""
        text = SPACE + word.decode("utf-8", "replace")
        alpha = self.forward(text)
        share = [0.0] * len(text) + [times]  # expected number of cuts at each place
        for end in range(len(text), 0, -1):
            if share[end] > 1e-9 * times:
                for start, p in self.arcs(text, end):
                    part = share[end] * math.exp(alpha[start] + p - alpha[end])
                    share[start] += part
                    into[text[start:end]] = into.get(text[start:end], 0.0) + part


class Speller:
    """The sums of a :class:`Lattice` for many words at once, with arrays over words of equal length."""

    def __init__(self, pieces: dict[str, float]):
        self.lattice = Lattice(pieces)
        self.names = list(pieces)

    @cached_property
    def tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the pieces' sorted hashes, their numbers, and which high bits of hashes occur."""
        of_length: dict[int, list[int]] = {}
        for number, piece in enumerate(self.names):
            of_length.setdefault(len(piece), []).append(number)
        tables = []
        for length in range(1, self.lattice.longest + 1):
            numbers = np.array(of_length.get(length, []), np.int64)
            hashes = np.zeros(len(numbers), np.uint64)
            for char in self._chars([self.names[i] for i in numbers], length):
                hashes = hashes * FACTOR + char
            order = np.argsort(hashes)
            occurs = np.zeros(1 << 16, bool)
            occurs[(hashes * FACTOR) >> np.uint64(48)] = True
            tables.append((hashes[order], numbers[order], occurs))
        return tables

    @cached_property
    def scores(self) -> np.ndarray:
        return np.array(list(self.lattice.pieces.values()))

    @staticmethod
    def _chars(texts: list[str], length: int) -> np.ndarray:
        """Code points, one row for each place and one column for each text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return np.ascontiguousarray(points.reshape(len(texts), length).T).astype(np.uint64)

    def _arcs(self, texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability and number (or -1) of the piece for each end, piece length and text."""
        chars = self._chars(texts, length)
        longest = min(length, self.lattice.longest)
        weights = np.full((length, longest, len(texts)), -np.inf)
        numbers = np.full(weights.shape, -1, np.int32)
        bytes_each = 1 + sum((chars >= limit).astype(np.int8) for limit in (0x80, 0x800, 0x10000))
        weights[:, 0] = self.lattice.byte * bytes_each
        hashes = np.zeros_like(chars)
        for size, (sorted_hashes, pieces, occurs) in enumerate(self.tables[:longest], 1):
            hashes = hashes[:length - size + 1] * FACTOR + chars[size - 1:]
            start, text = np.nonzero(occurs[(hashes * FACTOR) >> np.uint64(48)])
            if len(start):
                wanted = hashes[start, text]
                at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
                same = sorted_hashes[at] == wanted
                place = start[same] + size - 1, size - 1, text[same]
                numbers[place] = pieces[at[same]]
                weights[place] = self.scores[pieces[at[same]]]
        return weights, numbers

    @staticmethod
    def _forward(weights: np.ndarray) -> np.ndarray:
        length, longest, texts = weights.shape
        alpha = np.zeros((length + 1, texts))
        for end in range(1, length + 1):
            k = min(longest, end)
            found = alpha[end - k:end][::-1] + weights[end - 1, :k]
            most = found.max(axis=0)
            alpha[end] = most + np.log(np.exp(found - most).sum(axis=0))
        return alpha

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[int, list[bytes], list[str]]]:
        """Words and their texts by length; length 0 marks those to spell one by one."""
        of_length: dict[int, list[tuple[bytes, str]]] = {}
        for word in words:
            text = SPACE + word.decode("utf-8", "replace")
            of_length.setdefault(len(text) if len(text) <= LONG_WORD else 0, []).append((word, text))
        for length, some in of_length.items():
            step = max(1, BLOCK_CHARS // max(1, length))
            for i in range(0, len(some), step):
                part = some[i:i + step]
                yield (length if len(part) >= FEW_WORDS else 0), *map(list, zip(*part))

    def spell(self, words: list[bytes]) -> Iterator[tuple[bytes, float]]:
        """Each word with the log of the summed probability of its segmentations."""
        for length, some, texts in self._blocks(words):
            if length:
                yield from zip(some, self._forward(self._arcs(texts, length)[0])[-1].tolist())
            else:
                yield from ((word, self.lattice.word(word)) for word in some)

    def spell_all(self, words: list[bytes]) -> np.ndarray:
        """The same as an array in the order of the words, which are distinct."""
        found = dict(self.spell(words))
        return np.array([found[word] for word in words], float)

    def expect(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words, one occurrence of each."""
        total, alone = np.zeros(len(self.names)), {}
        for length, some, texts in self._blocks(words):
            if not length:
                for word in some:
                    self.lattice.expect(word, 1.0, alone)
                continue
            weights, numbers = self._arcs(texts, length)
            alpha = self._forward(weights)
            share = np.zeros_like(alpha)  # expected number of cuts at each place
            share[-1] = 1.0
            for end in range(length, 0, -1):
                k = min(weights.shape[1], end)
                part = share[end] * np.exp(alpha[end - k:end][::-1] + weights[end - 1, :k] - alpha[end])
                share[end - k:end] += part[::-1]
                weights[end - 1, :k] = part
            pieces = numbers >= 0
            total += np.bincount(numbers[pieces], weights[pieces], len(self.names))
        return total + np.array([alone.get(name, 0.0) for name in self.names]) if alone else total


@lru_cache(maxsize=1)
def speller(shared: Broadcast) -> Speller:
    """The speller of broadcast pieces, made once in each worker."""
    return Speller(shared.value)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, one after another, and for each the number of its text.

    Words are split at ASCII white space, with A-Z lower-cased.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at an end of a text leaves an empty word there
    return words.filter(real).cast(pa.binary()), owners.filter(real).to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the whole texts of a one-column frame: ``word``, ``n``.

    Each text has one end, the empty word.
    """
    def columns(batch: pa.RecordBatch) -> Iterator[tuple]:
        words, counts = words_of(batch.columns[0])[0].value_counts().flatten()
        yield words, counts
        yield [END], [len(batch)]

    return map_texts(texts, columns, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, pieces: dict[str, float], rounds: int = ROUNDS) -> dict[str, float]:
    """Fit piece probabilities to how words are spelled, each distinct word counting once.

    Pieces serve for words that training texts don't have, and new words are spelled like rare ones.
    """
    spelled = words.where(F.length("word") > 0).select("word")
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary file

        def rows(incoming: Iterator[tuple], shared=shared) -> Iterator[tuple]:
            speller = Speller(shared.value)
            total = np.zeros(len(speller.names))
            while some := [word for (word,) in itertools.islice(incoming, WORDS_TOGETHER)]:
                total += speller.expect(some)
            yield from ((piece, n) for piece, n in zip(speller.names, total.tolist()) if n)

        found = dict(map_rows(spelled, rows, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect())
        total = sum(found.values()) + 1
        pieces = {p: math.log((found.get(p, 0.0) + math.exp(prior)) / total) for p, prior in pieces.items()}
    return pieces


def score_texts(docs: DataFrame, training: DataFrame, pieces_path: str, id_col: str = "doc_id",
                text_col: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Log10 probability of every whole text, under a model learned from the texts of ``training``.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those that training texts have),
    ``train_tokens``, ``base_score`` (a plain model of words with half a count added to each) and
    ``score`` (the lattice's). A null text counts as empty and is only an end. Ids must be unique;
    other columns are dropped. Without training texts, words have the probability of their pieces.
    """
    spark = docs.sparkSession
    words = cut_lineage(count_words(training.select(text_col)))
    total, distinct, once, ends = words.agg(
        F.sum("n"), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1)), F.sum(F.when(F.length("word") == 0, F.col("n")))).first()
    total, distinct, ends = total or 0, distinct or 0, ends or 0
    new = (once + 1) / (total + 2)  # share of words not seen before (Good and Turing)
    pieces = fit_pieces(words, vocabulary(pieces_path))
    floor = total + 0.5 * (distinct + 1)

    def both(n: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probabilities of words that occur ``n`` times in training, plain and by the lattice."""
        whole = np.where(n > 0, np.log((1 - new) * np.maximum(n, 1) / max(1, total)), -np.inf)
        return np.log10((n + 0.5) / floor), np.logaddexp(whole, spelled + math.log(new)) / math.log(10)

    # An end is no word that could be spelled, unless there is nothing else to go by.
    end_base, end_score = (float(x[0]) for x in both(np.array([ends]), np.array([-np.inf if total else 0.0])))
    top = words.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(frequent_words).toArrow().combine_chunks()
    frequent = pa.array(top["word"].to_pylist(), pa.binary())
    shared = spark.sparkContext.broadcast(
        (frequent, *both(top["n"].to_numpy(), Speller(pieces).spell_all(frequent.to_pylist()))))
    shared_pieces = spark.sparkContext.broadcast(pieces)

    def columns(batch: pa.RecordBatch) -> Iterator[tuple]:
        """A row of sums for each text, and a row for each of its words that isn't frequent."""
        keys, texts = batch.columns
        frequent, base, score = shared.value
        found, owners = words_of(texts)
        at = pc.fill_null(pc.index_in(found, value_set=frequent), -1).to_numpy()
        known = at >= 0
        each = lambda chosen, weights=None: np.bincount(owners[chosen], weights, len(batch))
        none = pa.nulls(len(batch))
        yield (keys, none, none, each(slice(None)) + 1, each(known) + (ends > 0),
               each(known, base[at[known]]) + end_base, each(known, score[at[known]]) + end_score)
        rare = found.filter(pa.array(~known)).dictionary_encode()
        if len(rare):
            size = len(rare.dictionary)
            pairs, times = np.unique(owners[~known] * size + rare.indices.to_numpy(), return_counts=True)
            none = pa.nulls(len(pairs))
            yield keys.take(pa.array(pairs // size)), rare.dictionary.take(pa.array(pairs % size)), times, none, none, none, none

    def looked_up(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, times, n, found = batch.columns
        words = found.dictionary_encode()
        spelled = speller(shared_pieces).spell_all(words.dictionary.to_pylist())[words.indices.to_numpy()]
        times, n = times.to_numpy(), pc.fill_null(n, 0).to_numpy()
        base, score = both(n, spelled)
        yield keys, np.zeros(len(n), np.int64), times * (n > 0), times * base, times * score

    kept = docs.select(F.col(id_col), F.col(text_col))
    key = f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}"
    sums = "n_tokens long, n_known long, base double, score double"
    parts = cut_lineage(map_texts(kept, columns, f"{key}, word binary, times long, {sums}"))
    rare = parts.where("word is not null").select(id_col, "word", "times").join(words, "word", "left")
    summed = parts.where("word is null").select(id_col, "n_tokens", "n_known", "base", "score").unionByName(
        map_texts(rare.select(id_col, "times", "n", "word"), looked_up, f"{key}, {sums}"))
    return summed.groupBy(id_col).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's log10 probability, by a model that learns from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return score_texts(docs, docs.where(~held_out), path).withColumn("held_out", held_out)
