"""Find the documents that match each query text best, by weighted terms.

Rare terms weigh more, repeats of a term in a document add less and less, and long documents are
marked down. All arithmetic after the terms' weights is in whole numbers, so every cluster gives the
same ranking.

Queries are handled in blocks whose vocabulary has a fixed bound. For each block, one pass over the
documents counts only the block's terms and writes them to a table. In a second pass each task holds a
few thousand documents at a time and, for every query, groups them by *presence mask*: the set of the
query's terms that a document has, as bits. All documents of a mask share an upper bound of their
score. Masks are evaluated from the highest bound down, and the rest is left out as soon as no bound
reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from unirecord.llm.batches import map_rows, ship_package
from unirecord.session import checkpoint_dir, new_run_id

#: Share, in percent, of a document's length that counts against it.
LENGTH_SHARE = 75
#: A block of queries has at most so many terms, repeats not counted, or is a single query.
BLOCK_TERMS = 100_000
#: Documents ranked together, and the largest product of a query's terms and the documents looked at together.
TOGETHER, CELLS = 4096, 1 << 22
PIECE_BYTES = 1 << 20

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text in order, in lists of bounded size."""
    data = (text or "").encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        if end < len(data):
            end = data.find(b" ", end)
            end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Query(NamedTuple):
    name: object
    terms: np.ndarray    # numbers of its distinct terms in the block's vocabulary
    repeats: np.ndarray  # how often it has each


def query_blocks(queries: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[tuple[list[Query], dict[bytes, int]]]:
    """Blocks of queries, each with its vocabulary; the queries' terms are counted in Spark and fetched bit by bit."""
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for name, text in incoming:
            counts = Counter(term for some in terms_of(text) for term in some)
            if counts:
                yield name, list(counts), list(counts.values())

    kept = queries.select(F.col(id_col).alias("name"), F.col(text_col).alias("text")).distinct()
    id_type = kept.schema["name"].dataType.simpleString()
    block, vocabulary = [], {}
    for name, terms, repeats in map_rows(kept, rows, f"name {id_type}, terms array<binary>, repeats array<bigint>").toLocalIterator():
        if block and len(vocabulary) + len(terms) > most:
            yield block, vocabulary
            block, vocabulary = [], {}
        numbers = [vocabulary.setdefault(bytes(term), len(vocabulary)) for term in terms]
        block.append(Query(name, np.array(numbers), np.array(repeats)))
    if block:
        yield block, vocabulary


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any terms: ``id``, their number ``n``, and the terms of the vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        number = shared.value.get
        for name, text in incoming:
            n, counts = 0, Counter()
            for some in terms_of(text):
                n += len(some)
                counts.update(map(number, some))
            counts.pop(None, None)
            if n:
                yield name, n, list(counts), list(counts.values())

    id_type = docs.schema["id"].dataType.simpleString()
    return map_rows(docs, rows, f"id {id_type}, n long, terms array<int>, counts array<bigint>")


class Best:
    """The best documents of one query so far: highest scores first, equal ones by ascending id."""

    def __init__(self, size: int):
        self.size, self.rows = size, []

    def least(self) -> int:
        """The score that a document must reach to get in."""
        return -self.rows[-1][0] if len(self.rows) == self.size else 1

    def add(self, rows: list[tuple]) -> None:
        self.rows = sorted(self.rows + rows)[:self.size]


def presence_masks(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group columns by which of their rows are true: a member of each group, and each column's group."""
    bits = np.packbits(found, axis=0)
    bits = np.ascontiguousarray(np.pad(bits, ((0, -len(bits) % 4), (0, 0))).T).view("<u4")
    group, first = np.zeros(len(bits), np.uint64), None
    for word in bits.T:
        _, first, group = np.unique(group << np.uint64(32) | word, return_index=True, return_inverse=True)
        group = group.astype(np.uint64)
    return first, group.astype(np.int64)


def rank_columns(parts: np.ndarray, weights: np.ndarray, names: list, best: Best) -> int:
    """Add the best columns of ``parts``, a row for each term of a query; returns how many were evaluated."""
    found = parts > 0
    first, group = presence_masks(found)
    bounds = (weights * parts.max(axis=1)) @ found[:, first]
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > 0]
    place = np.full(len(bounds), len(order))
    place[order] = np.arange(len(order))
    columns = np.argsort(place[group], kind="stable")  # documents of the mask with the highest bound come first
    reach = bounds[group[columns]]
    done, step = 0, 2 * best.size
    while done < len(columns) and reach[done] >= best.least():
        some = columns[done:done + step]
        scores = weights @ parts[:, some]
        good = np.flatnonzero(scores >= best.least())
        best.add([(-int(scores[i]), (names[some[i]] is not None, names[some[i]]), int(np.count_nonzero(found[:, some[i]])))
                  for i in good])
        done, step = done + len(some), 2 * step
    return min(done, len(columns))


def rank_documents(index: DataFrame, block: list[Query], weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """Each task's best documents for every query of the block."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast((block, weights))
    schema = f"query int, doc {index.schema['id'].dataType.simpleString()}, score long, matched int"
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    ship_package(spark.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                rank_batch(batch.slice(start, TOGETHER), queries, weight, best)
        rows = [(number, name[1], -score, matched) for number, one in enumerate(best) for score, name, matched in one.rows]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def rank_batch(batch: pa.RecordBatch, queries: list[Query], weight: np.ndarray, best: list[Best]) -> None:
        names, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        terms, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        column = np.repeat(np.arange(len(n)), np.diff(batch.column(2).offsets.to_numpy()))
        long = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * int(size) * documents // length for size in n], np.int64)
        part = 1_000_000_000 * counts // (1000 * counts + 8 * long[column])
        by_term = np.argsort(terms, kind="stable")
        terms, column, part = terms[by_term], column[by_term], part[by_term]
        for query, found in zip(queries, best):
            begins, ends = np.searchsorted(terms, query.terms), np.searchsorted(terms, query.terms, side="right")
            sizes = ends - begins
            if not sizes.any():
                continue
            at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            row = np.repeat(np.arange(len(sizes)), sizes)
            width = max(1, min(len(n), CELLS // len(sizes)))
            for left in range(0, len(n), width):
                inside = slice(None) if width == len(n) else (column[at] >= left) & (column[at] < left + width)
                parts = np.zeros((len(sizes), min(width, len(n) - left)), np.int64)
                parts[row[inside], column[at][inside] - left] = part[at][inside]
                rank_columns(parts, weight[query.terms] * query.repeats, names[left:left + width], found)

    return index.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each query with a score above 0.

    Returns ``query_id``, ``rank`` (from 1), ``id_col``, ``score`` and ``matched``, the number of the
    query's distinct terms in the document. Equal scores are ranked by ascending id. Null texts have no
    terms, and queries or documents without terms are in no result. Repeated query rows count once; two
    texts under one query id are ranked apart. Every document row is a document of its own, repeated ones
    too. Long texts are read whole, in pieces. An empty table on either side
    gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = kept.schema["id"].dataType.simpleString()
    name_type = queries.schema[query_id].dataType.simpleString()
    columns = f"`{query_id}` {name_type}, rank int, `{id_col}` {id_type}, score long, matched int"
    result = spark.createDataFrame([], columns)
    for block, vocabulary in query_blocks(queries, query_id, query_text, block_terms):
        path = f"{checkpoint_dir(spark)}/terms_{new_run_id()}"
        count_terms(kept, vocabulary).write.parquet(path)
        index = spark.read.parquet(path)
        documents, length = index.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's vocabulary
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc"))
        names = spark.createDataFrame([(i, q.name) for i, q in enumerate(block)], f"query int, name {name_type}")
        result = result.unionByName(
            rank_documents(index, block, weights, documents, length, top)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query")  # no more rows than the block has terms
            .select(F.col("name").alias(query_id), "rank", F.col("doc").alias(id_col), "score", "matched"))
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best: where a reviewer looks for its source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(docs, items).select("item_id", "rank", "doc_id", "score")
