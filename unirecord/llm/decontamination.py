"""Find passages of test sets in training documents with a positional inverted index.

For every window of consecutive words of a test item, the two words that are rarest in the training
documents are its anchors. Only anchors are indexed: for each, the documents it occurs in and its
positions there. Intersecting the lists of a window's two anchors, each shifted by the anchor's place
in the window, leaves the few places where the window can lie; these are compared word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unirecord.llm.batches import map_rows
from unirecord.session import cut_lineage

WINDOW_WORDS = 13
#: Test items are looked for in blocks of about so many words, which each task holds in memory.
BLOCK_WORDS = 1_000_000

#: ASCII letters, lower-cased, digits and all non-ASCII characters make up words; the rest separates them.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def _id_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def term_counts(docs: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How often each of some terms occurs in all whole texts of ``docs``, a frame of one column."""
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        found: Counter = Counter()
        for (text,) in incoming:
            found.update(filter(terms.__contains__, words_of(text)))
        yield from found.items()

    return dict(map_rows(docs, rows, "term binary, n long").groupBy("term").agg(F.sum("n")).collect())


def anchors(items: list[list[bytes]], counts: dict[bytes, int], window: int) -> list[tuple[int, list[int], bytes, int, bytes, int]]:
    """For all windows: item, places of those with the same two rarest words, and these words with their places in the item."""
    found = {}
    for i, words in enumerate(items):
        for start in range(max(1, len(words) - window + 1)):
            places = range(start, min(start + window, len(words)))
            first, second = (sorted(places, key=lambda p: (counts.get(words[p], 0), words[p], p)) * 2)[:2]
            if counts.get(words[first]):
                found.setdefault((i, first, second), []).append(start)
    return [(i, starts, items[i][a], a, items[i][b], b) for (i, a, b), starts in found.items()]


def positional_index(docs: DataFrame, terms: set[bytes], id_col: str, text_col: str) -> DataFrame:
    """Postings of some terms: ``term``, ``id_col`` and ``positions`` in the text, counted in words.

    One more row for each document, with no term, has the document's length as its only position.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in incoming:
            words = words_of(text)
            yield None, key, [len(words)]
            if not terms.isdisjoint(words):
                places: dict[bytes, list[int]] = {}
                for position, word in enumerate(words):
                    if word in terms:
                        places.setdefault(word, []).append(position)
                for word, positions in places.items():
                    yield word, key, positions

    kept = docs.select(F.col(id_col), F.col(text_col))
    return map_rows(kept, rows, f"term binary, `{id_col}` {_id_type(docs, id_col)}, positions array<int>")


def _runs(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and length of each run of true values that is long enough."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]]).astype(np.int8)))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= least:
            yield start, end - start


def compare(words: list[bytes], item: list[bytes], places: list[tuple[int, int]], window: int, slop: int) -> set[tuple[int, int, int, str]]:
    """Matches of an item near candidate places: start in text and item, length, and kind."""
    found, least = set(), min(window, len(item))
    for shift in {shift for shift, _ in places}:
        first, last = max(0, -shift), min(len(item), len(words) - shift)
        same = np.array([words[shift + p] == item[p] for p in range(first, last)], bool)
        found |= {(shift + first + start, first + start, n, "phrase") for start, n in _runs(same, least)}
    if slop:
        for shift, start in places:
            begin, part = shift + start, item[start:start + least]
            around = Counter(words[max(0, begin - slop):begin + least + slop])
            exact = any(a <= begin + slop and begin - slop <= a + n - least for a, _, n, kind in found if kind == "phrase")
            if not exact and not Counter(part) - around:
                found.add((max(0, begin), start, least, "near"))
    return found


def find_passages(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                  slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where passages of test items occur in documents, and every document's number of words.

    The first frame has a row for each passage: ``id_col``, ``item_col``, ``start`` and ``item_start``
    (in words), ``n_words`` and ``kind``: ``phrase`` for ``window`` or more consecutive words of the
    item, as long as they go on. An item with fewer words must occur whole. With ``slop``, a window
    whose words all occur at most so many words away from their places is found too, as ``near``.
    The second frame has ``id_col`` and ``n_words``.

    Texts without words, null ones included, match nothing. Of repeated documents or items each is
    matched. Other columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col), F.col(text_col))
    asked = tests.select(F.col(item_col), F.col(item_text_col))
    size = asked.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    blocks = 1 + size // (6 * BLOCK_WORDS)
    matches, lengths = None, None
    for block in range(blocks):
        part = [(r[0], words_of(r[1])) for r in asked.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block).collect()]
        part = [(key, words) for key, words in part if words]
        counts = term_counts(texts.select(text_col), {w for _, words in part for w in words})
        pairs = anchors([words for _, words in part], counts, window)
        index = cut_lineage(positional_index(texts, {t for p in pairs for t in (p[2], p[4])}, id_col, text_col))
        if lengths is None:
            lengths = index.where("term is null").select(id_col, F.col("positions")[0].cast("long").alias("n_words"))
        wanted = F.broadcast(spark.createDataFrame(
            [(bytearray(p[2]), bytearray(p[4]), p[0], p[1][0], p[3], p[5]) for p in pairs],
            "term binary, other binary, item int, place int, first int, second int"))
        postings = index.where("term is not null")
        rarest = postings.join(wanted, "term").select(
            id_col, "other", "item", "place", "second", F.explode("positions").alias("at")).withColumnRenamed("at", "_at")
        rarest = rarest.join(wanted.select("item", "second", "place", "first"), ["item", "second", "place"]) \
            .select(id_col, F.col("other").alias("term"), "item", "place", "second", (F.col("_at") - F.col("first")).alias("shift"))
        places = rarest.join(postings, ["term", id_col]).where(
            F.exists("positions", lambda p: F.abs(p - F.col("second") - F.col("shift")) <= slop))
        by_doc = places.groupBy(id_col).agg(F.collect_set(F.struct("item", "shift", "place")).alias("places"))
        starts = {(p[0], p[1][0]): p[1] for p in pairs} if slop else {}  # exact phrases need no windows
        found = _compare_all(texts.join(by_doc, id_col), part, starts, id_col, _id_type(docs, id_col), item_col,
                             _id_type(tests, item_col), window, slop)
        matches = found if matches is None else matches.unionByName(found)
    return matches, lengths


def _compare_all(candidates: DataFrame, part: list[tuple[object, list[bytes]]], starts: dict[tuple[int, int], list[int]],
                 id_col: str, id_type: str, item_col: str, item_type: str, window: int, slop: int) -> DataFrame:
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, places in incoming:
            words, by_item = words_of(text), {}
            for p in places:
                by_item.setdefault(p["item"], []).extend(
                    (p["shift"], start) for start in starts.get((p["item"], p["place"]), [p["place"]]))
            for item, at in by_item.items():
                for match in sorted(compare(words, part[item][1], at, window, slop)):
                    yield key, part[item][0], *match

    return map_rows(candidates, rows, f"`{id_col}` {id_type}, `{item_col}` {item_type}, start long, item_start long, n_words long, kind string")


def covered_words(matches: DataFrame, id_col: str) -> DataFrame:
    """Per document the number of words that lie in any of its passages, as ``n_hit``."""
    earlier = Window.partitionBy(id_col).orderBy("start", "n_words").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n_words")
    passages = matches.select(id_col, "start", "n_words").distinct()
    new = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    return passages.select(id_col, new.alias("new")).groupBy(id_col).agg(F.sum("new").alias("n_hit"))


def contamination(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """How much of each document are passages of test items.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words in such passages), ``items`` (the items' ids as
    sorted strings) and ``contaminated``: at least a twentieth of the words.
    """
    matches, lengths = find_passages(docs, tests, id_col, item_col=item_col)
    matches = cut_lineage(matches)
    items = matches.groupBy(id_col).agg(F.sort_array(F.collect_set(F.col(item_col).cast("string"))).alias("items"))
    hits = covered_words(matches, id_col).join(items, id_col)
    joined = lengths.join(hits, id_col, "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return joined.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Every document with its share of benchmark passages, to keep test answers out of training."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
