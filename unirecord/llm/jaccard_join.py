"""Near-duplicate documents: an exact join of sets of word n-grams by Jaccard similarity.

Small and large sets find their partners in different ways. A *small* set lists all its subsets of
the few sizes that it must share with a partner. A *large* set posts only its rarest n-grams to
inverted lists, as many as make sure that it meets every partner in at least one list, and the lists
are scanned. The boundary between small and large is the size up to which subsets cost less than
scanning, by the average length of the lists.

N-grams that many documents have come last in every set, so lists stay short where many texts
share a passage. In a list every set is compared with only one other first. Sets that are connected
by then need no more comparisons with each other, so large groups of near copies cost little more
than their size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unirecord.llm.batches import map_columns, map_rows
from unirecord.llm.skew import join_groups
from unirecord.operators.components import connected_components
from unirecord.session import cut_lineage

#: N-grams are counted in portions of so many; those met rarely in a portion are taken for rare.
PORTION, LOCAL_COUNT = 4_000_000, 2
#: The most frequent n-grams that are put last; this only bounds memory, not what is found.
FREQUENT = 500_000
#: Bits by which tasks skip documents that no comparison needs.
MARKS = 1 << 22
#: Links left at which one task finishes the groups, to spare the driver the plans of the last rounds.
LAST_EDGES = 1_000_000


#: An odd number whose powers mark a byte's place in a word, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([b])) for b in range(256)), np.uint64)
WHITE = bytes(b in b" \t\n\r\x0b\x0c" for b in range(256))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    factors = np.full((2, n), np.array([[BASE], [INVERSE]], np.uint64))
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, from differences of sums that run over the whole text; A-Z count as a-z."""
    raw = text.encode("utf-8", "replace").lower() + b" "
    up, down = powers(1 << max(20, len(raw).bit_length()))
    sums = np.cumsum(BYTE_VALUES[np.frombuffer(raw, np.uint8)] * up[:len(raw)])
    white = np.frombuffer(b"\x01" + raw.translate(WHITE), np.int8)
    edges = np.diff(white)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return (sums[ends - 1] - before) * down[starts]


FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93)]


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of words, A-Z lower-cased; of the whole text if it has fewer words."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return np.empty(0, np.uint64)
    n = min(n, len(hashes))
    mixed = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        mixed ^= hashes[i:len(hashes) - n + 1 + i]
        mixed *= FACTORS[i % 4]
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_id(members: np.ndarray) -> int:
    """A 64-bit hash of a whole set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)


def parity_sketch(members: np.ndarray) -> bytes:
    """One bit for each remainder of the members: whether an odd number of them has it. About a bit a member."""
    bits = 1 << max(6, len(members).bit_length())
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """So many members at least are in only one of the two sets with these sketches."""
    short, long = sorted((a, b), key=len)
    folded = np.bitwise_xor.reduce(np.frombuffer(long, np.uint8).reshape(-1, len(short)), axis=0)
    return int.from_bytes((folded ^ np.frombuffer(short, np.uint8)).tobytes(), "little").bit_count()


class Threshold:
    """What a similarity of at least ``percent`` demands of two sets' sizes."""

    def __init__(self, percent: int):
        self.percent = percent

    def least_shared(self, size: int) -> int:
        """Members that a set shares at least with any partner that isn't larger than ``size``, its own size included."""
        return -(-self.percent * size // 100)

    def subset_sizes(self, size: int) -> list[int]:
        """Sizes of subsets that a set and any partner of up to its largest possible size both have."""
        return sorted({self.least_shared(t) for t in range(size, 100 * size // self.percent + 1)} & set(range(size + 1)))

    def subsets(self, size: int) -> int:
        return sum(math.comb(size, k) for k in self.subset_sizes(size))

    def posted(self, size: int) -> int:
        """So many members, the first in the common order, meet every partner in at least one."""
        return size - self.least_shared(size) + 1

    def boundary(self, scanned: float) -> int:
        """The largest size up to which listing subsets costs no more than scanning lists of this average length."""
        size = 1
        while self.subsets(size + 1) <= self.posted(size + 1) * (1 + scanned):
            size += 1
        return size

    def possible(self, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
        """Whether two sets that first meet in a member at these places can be similar enough."""
        shared = F.least(size_a - place_a, size_b - place_b)
        return 100 * shared >= self.percent * (size_a + size_b - shared)


def describe_sets(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """For each row its ``set`` (null if it has no words), ``size`` and ``sketch``; and counts of frequent n-grams.

    Rows of counts have no ``id``: ``set`` is an n-gram, ``size`` how often portions of the corpus had it.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        waiting, total = [], 0

        def frequent() -> Iterator[tuple]:
            grams, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= LOCAL_COUNT
            yield from zip(itertools.repeat(None), _signed(grams[often]).tolist(), counts[often].tolist(), itertools.repeat(None))

        for key, text in incoming:
            members = shingles(text, n)
            yield (key, set_id(members), len(members), parity_sketch(members)) if len(members) else (key, None, 0, None)
            waiting.append(members)
            total += len(members)
            if total >= PORTION:
                yield from frequent()
                waiting, total = [], 0
        if total:
            yield from frequent()

    kept = docs.select(F.col(id_col), F.col(text_col))
    return map_rows(kept, rows, f"id {kept.schema[id_col].dataType.simpleString()}, set long, size long, sketch binary")


def post_sets(texts: DataFrame, n: int, limit: Threshold, boundary: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Postings ``key``, ``set``, ``size`` and ``place`` of all sets: subsets of small ones, rare members of others."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)  # at most FREQUENT n-grams

    def columns(incoming: Iterator[tuple]) -> Iterator[tuple]:
        grams, counts = shared.value
        seen: set[int] = set()
        keys, owners, waiting = [], [], 0  # arrays of keys; for each its set, size and whether keys are in order

        def flush() -> tuple:
            each = np.array([len(k) for k in keys])
            own, size, ordered = (np.repeat(np.array(x, np.int64), each) for x in zip(*owners))
            place = (np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)) * ordered
            return _signed(np.concatenate(keys)), own, size.astype(np.int32), place.astype(np.int32)

        for (text,) in incoming:
            members = shingles(text, n)
            size = len(members)
            if not size or (own := set_id(members)) in seen:
                continue
            if len(seen) < 1_000_000:
                seen.add(own)
            if size <= boundary:
                some = [xxhash.xxh3_64_intdigest(np.array(part, np.uint64).tobytes(), k)
                        for k in limit.subset_sizes(size) for part in itertools.combinations(members.tolist(), k)]
                keys.append(np.array(some, np.uint64))
                owners.append((own, size, 0))
                waiting += len(some)
            if size >= limit.least_shared(boundary + 1):  # it may have a large partner
                order = members
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, members), len(grams) - 1)
                    order = members[np.argsort(np.where(grams[at] == members, counts[at], 0), kind="stable")]
                keys.append(order[:limit.posted(size)])
                owners.append((own, size, 1))
                waiting += len(keys[-1])
            if waiting > 100_000:
                yield flush()
                keys, owners, waiting = [], [], 0
        if keys:
            yield flush()

    return map_columns(texts, columns, "key long, set long, size int, place int")


def read_sets(docs: DataFrame, wanted: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """``set`` and ``members`` of the documents whose ``id`` is in ``wanted``, and of a few others.

    Nothing is shuffled: each task knows which of MARKS remainders of hashed ids are wanted and skips
    all other documents by that.
    """
    remainder = F.pmod(F.xxhash64("id"), F.lit(MARKS)).cast("int")
    marks = np.zeros(MARKS, bool)
    marks[wanted.select(remainder.alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        marks = np.unpackbits(shared.value)
        for mark, text in incoming:
            if marks[mark] and len(members := shingles(text, n)):
                yield set_id(members), members.tobytes()

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_rows(named.select(remainder.alias("mark"), "text"), rows, "set long, members binary")


def likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` without those whose sketches differ too much for sets that are similar enough.

    ``sketches`` has ``set``, ``size`` and ``sketch``. Most pairs that only share a passage end here,
    before their whole sets are read.
    """
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, size_a, size_b, first, second in incoming:
            both, apart = size_a + size_b, least_difference(first, second)
            if 100 * (both - apart) >= percent * (both + apart):
                yield a, b

    both = pairs.join(sketches.toDF("a", "size_a", "first"), "a").join(sketches.toDF("b", "size_b", "second"), "b")
    return map_rows(both.select("a", "b", "size_a", "size_b", "first", "second"), rows, "a long, b long")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar enough."""
    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, first, second in incoming:
            x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
            both = len(x) + len(y)
            shared = both - len(np.unique(np.concatenate([x, y])))
            if 100 * shared >= percent * (both - shared):
                yield a, b

    both = pairs.join(sets.toDF("a", "first"), "a").join(sets.toDF("b", "second"), "b")
    return map_rows(both.select("a", "b", "first", "second"), rows, "a long, b long")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by the similarity of their sets of word n-grams.

    Two documents are linked when the Jaccard similarity of their sets is at least ``percent`` / 100.
    Returns ``id_col``, ``n_shingles`` (the set's size) and ``component_id``, the smallest id that
    links lead to, the document's own included. A text with fewer than ``n`` words has one n-gram,
    all its words. A text without words, null or empty, has none and no links. Ids must be unique;
    other columns are dropped.
    """
    limit = Threshold(percent)
    described = cut_lineage(describe_sets(docs, n, id_col, text_col))
    documents = described.where("id is not null")
    counts = described.where("id is null").groupBy("set").agg(F.sum("size").alias("n")).orderBy(F.desc("n"), "set").limit(FREQUENT).toArrow()
    grams, often = counts["set"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    by_gram = np.argsort(grams)
    total = documents.agg(F.sum("size")).first()[0] or 0
    scanned = (total + float((often.astype(float) ** 2).sum())) / max(1, total)
    boundary = limit.boundary(scanned)

    firsts = cut_lineage(documents.where("set is not null").groupBy("set")
                        .agg(F.min(F.struct("id", "size", "sketch")).alias("first")).select("set", "first.*"))
    sketches, firsts = firsts.select("set", "size", "sketch"), firsts.select("set", "id")
    posted = post_sets(docs.select(F.col(text_col)), n, limit, boundary, (grams[by_gram], often[by_gram]))
    met = cut_lineage(shared_lists(posted))

    def similar_of(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(likely(pairs, sketches, percent))
        wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        sets = cut_lineage(read_sets(docs, firsts.join(wanted, "set"), n, id_col, text_col))
        return cut_lineage(similar(pairs, sets, percent))

    possible = limit.possible(F.col("size"), F.col("place"), F.col("head.size"), F.col("head.place"))
    tried = cut_lineage(met.where((F.col("set") != F.col("head.set")) & possible)
                        .select(F.least("set", "head.set").alias("a"), F.greatest("set", "head.set").alias("b")).distinct())
    found = similar_of(tried)
    rest = cut_lineage(unconnected_pairs(met, connected_components(found, LAST_EDGES), limit).join(tried, ["a", "b"], "left_anti"))
    found = found.unionByName(similar_of(rest))

    groups = connected_components(
        found.join(firsts.toDF("a", "id_a"), "a").join(firsts.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b")),
        LAST_EDGES)
    of_set = firsts.join(groups.toDF("id", "component_id"), "id", "left").select("set", F.coalesce("component_id", "id").alias("component_id"))
    sized = of_set.join(documents.groupBy("set").count(), "set")
    linked = join_groups(documents.where("set is not null"), sized, "set", "count").select("id", "size", "component_id")
    alone = documents.where("set is null").select("id", "size", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def shared_lists(posted: DataFrame) -> DataFrame:
    """Postings in lists of two or more different sets, each with the list's first one as ``head``."""
    whole = Window.partitionBy("key")
    return (posted.withColumn("head", F.min(F.struct("place", "set", "size")).over(whole))
            .withColumn("other", F.max("set").over(whole)).withColumn("least", F.min("set").over(whole))
            .where("other != least").drop("other", "least"))


def unconnected_pairs(met: DataFrame, components: DataFrame, limit: Threshold) -> DataFrame:
    """Pairs ``a`` < ``b`` that meet in a list and may be similar, but aren't connected yet."""
    known = met.join(components.toDF("set", "component"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    whole = Window.partitionBy("key")
    mixed = cut_lineage(known.withColumn("least", F.min("component").over(whole)).withColumn("most", F.max("component").over(whole))
                        .where("least != most").select("key", "set", "size", "place", "component"))
    one = mixed.toDF("key", "a", "size_a", "place_a", "component_a")
    two = mixed.toDF("key", "b", "size_b", "place_b", "component_b")
    fits = limit.possible(F.col("size_a"), F.col("place_a"), F.col("size_b"), F.col("place_b"))
    return one.join(two, "key").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & fits) \
        .select("a", "b").distinct()


def document_groups(spark, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)
