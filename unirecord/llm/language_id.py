"""Language identification with a sparse multinomial logistic regression on character n-grams.

Features are hashed character bigrams and trigrams of letters, weighted by TF-IDF (frequency in the
text times inverse document frequency over all labelled documents). Weights are learned online by
follow-the-regularised-leader with elastic-net penalties, which leaves most of them at zero. A
temperature fitted on documents kept aside makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows
from unirecord.llm.byte_bpe import LETTER, code_point_classes

UNDETERMINED = "und"
BUCKETS = 1 << 17
#: Labelled documents that the weights and the temperature are fitted on, languages in equal parts.
SAMPLE_DOCS = 4000
#: Relative frequencies are small; this brings typical features near 1.
SCALE = 10.0


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """For each code point its lower case if it is a letter, else a space."""
    points = np.full(len(code_point_classes()), 32, np.uint32)
    for c in np.flatnonzero(code_point_classes() == LETTER):
        points[c] = ord(chr(c).lower()[0])
    return points


def grams(text: str | None) -> np.ndarray:
    """Buckets of all bigrams and trigrams of a whole text; none if it has no letter.

    Case doesn't matter, and each run of other characters than letters counts as one space.
    """
    points = folded()[np.frombuffer((" " + (text or "") + " ").encode("utf-32-le", "surrogatepass"), "<u4")]
    letter = points != 32
    letter[1:] |= letter[:-1]
    letter[0] = True
    points = points[letter]
    if len(points) < 2:
        return np.empty(0, np.int64)
    two = points[:-1] * np.uint32(0x9E3779B1)
    two ^= points[1:] * np.uint32(0x85EBCA77)
    buckets = np.empty(2 * len(two) - 1, np.int64)
    np.right_shift(two * np.uint32(0x165667B1), np.uint32(32 - 17), out=buckets[:len(two)], casting="unsafe")
    three = two[:-1] * np.uint32(0xC2B2AE3D)
    three ^= points[2:] * np.uint32(0x27D4EB2F)
    np.right_shift(three, np.uint32(32 - 17), out=buckets[len(two):], casting="unsafe")
    return buckets


@dataclass
class LanguageModel:
    """Labels, one row of weights for each over the n-gram buckets, biases and a temperature."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        total = np.array([column.take(buckets).sum() for column in self.weights])
        return total * (SCALE / len(buckets)) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets = grams(text)
        if not len(buckets) or not self.labels:
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(buckets) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: list[tuple[int, np.ndarray, np.ndarray]], n_labels: int, n_features: int, epochs: int = 3,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases from (label, features, values), by per-coordinate FTRL-proximal steps."""
    z = np.zeros((n_features + 1, n_labels))
    n = np.zeros_like(z)

    def solved(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for label, features, values in examples:
            at = np.append(features, n_features)  # the last one is the bias
            x = np.append(values, 1.0)
            w = solved(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = solved(np.arange(n_features + 1))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the true labels most likely, by a search on a logarithmic grid."""
    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(labels) else 1.0


def document_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    """Number of documents with each n-gram bucket, over all rows; bucket -1 counts the documents."""
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        found, total = np.zeros(BUCKETS, np.int64), 0
        last = np.full(BUCKETS, -1, np.int64)
        for (text,) in incoming:
            buckets = grams(text)
            new = buckets[last[buckets] != total]
            last[new] = total
            found[np.unique(new) if len(new) < 20_000 else np.flatnonzero(last == total)] += 1
            total += 1
        yield -1, total
        yield from ((int(b), int(found[b])) for b in np.flatnonzero(found))

    return map_rows(docs.select(F.col(text_col)), rows, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit a model on rows with a label.

    Document frequencies cover all rows. The weights are fitted on at most ``sample_docs`` rows, drawn
    by a hash of the id so that languages have about equal parts; a fifth of them sets the temperature.
    Rows without label are ignored. Without any labelled row the model has no labels.
    """
    labelled = labelled.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(label_col).cast("string").alias("_label")) \
        .where(F.col("_label").isNotNull())
    counted = dict(labelled.groupBy("_label").count().collect())
    names = sorted(counted)
    if not names:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    frequency = document_frequencies(labelled, "_text").toPandas()  # one row a bucket at most
    docs = np.zeros(BUCKETS + 1)
    docs[frequency["bucket"]] = frequency["docs"]
    idf = np.log((1 + docs[-1]) / (1 + docs)) + 1

    weight = F.create_map(*[F.lit(x) for pair in counted.items() for x in pair])[F.col("_label")]
    draw = (F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) + 1) * weight  # the rarer a language, the sooner drawn
    drawn = labelled.select("_id", draw.alias("draw")).orderBy("draw", "_id").limit(sample_docs)

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for label, order, text in incoming:
            buckets = grams(text)
            if len(buckets):
                features, counts = np.unique(buckets, return_counts=True)
                yield label, order, len(buckets), features.astype("<i4").tobytes(), counts.astype("<i4").tobytes()

    sample = labelled.join(F.broadcast(drawn), "_id").select("_label", F.xxhash64("_id", F.lit(1)).alias("order"), "_text")
    found = map_rows(sample, rows, "label string, order long, total long, features binary, counts binary").collect()
    found.sort(key=lambda r: (r["order"], r["label"]))
    examples = []
    for r in found:
        features, counts = np.frombuffer(r["features"], "<i4"), np.frombuffer(r["counts"], "<i4")
        examples.append((names.index(r["label"]), features, counts * idf[features] * (SCALE / r["total"])))
    aside = examples[::5] if len(examples) >= 50 else []
    weights, bias = fit_ftrl([x for i, x in enumerate(examples) if not aside or i % 5], len(names), BUCKETS)
    logits = np.array([values @ weights[features] + bias for _, features, values in aside])
    temperature = fit_temperature(logits, np.array([label for label, _, _ in aside]))
    return LanguageModel(names, np.ascontiguousarray((weights * idf[:-1, None]).T.astype(np.float32)), bias, temperature)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id_col``, ``lang_pred`` and its probability, ``score``.

    A text that is null, empty or without letters is ``und`` with score 0. Repeated rows stay
    repeated; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by BUCKETS and the labels

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        predict = shared.value.predict
        for key, text in incoming:
            yield key, *predict(text)

    kept = docs.select(F.col(id_col), F.col(text_col))
    id_type = kept.schema[id_col].dataType.simpleString()
    return map_rows(kept, rows, f"`{id_col}` {id_type}, lang_pred string, score double")


def with_letters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` of every text that has a letter, whatever its language."""
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        return ((key,) for key, text in incoming if len(grams(text)))

    kept = docs.select(F.col(id_col), F.col(text_col))
    return map_rows(kept, rows, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}")


def held_out(id_col: str = "doc_id", parts: int = 3):
    """Whether a document is kept aside for tests: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % parts == 1


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, by a model trained on two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.withColumn("held_out", held_out())
