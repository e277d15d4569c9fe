"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each load of new documents is reduced to one
row per digest, compared with the index by a sort-merge anti-join that reads the index in place,
and only digests never seen before are appended. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.llm.skew import join_groups
from unirecord.session import cut_lineage, new_run_id, output_root

BUCKETS = 64


class DigestIndex:
    """Digests of all texts kept so far, each with the id of the document that holds it.

    The rows lie in ``path``, a folder that all executors share; ``table`` names them in the
    session's catalog. An index that an earlier session wrote is opened by the same arguments.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark, self.table = spark, table
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every new document whether it stays, and add the new texts to the index.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256 of the UTF-8
    text). Of equal texts in one load the row with the largest id stays, unless the index already
    has the text: then ``keep_id`` is the document that it names, and only that one stays if it comes again.
    So a load that failed after its digests were added can be run again and keeps the same documents.
    ``group_size`` counts the rows of this load. Rows repeated with the same id and text are one document:
    all are ``kept``, or none, and callers that want one row drop the others. A null text counts as
    empty; other columns are dropped. An empty load leaves the index as it is.
    """
    digests = cut_lineage(docs.select(
        F.col(id_col).alias("_id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest")))
    groups = cut_lineage(digests.groupBy("digest").agg(F.max("_id").alias("latest"), F.count(F.lit(1)).alias("group_size")))
    known = index.read()
    fresh = groups.join(known.hint("merge"), "digest", "left_anti").withColumn("keep_id", F.col("latest"))
    seen = groups.join(known.hint("merge"), "digest")
    decided = cut_lineage(fresh.withColumn("fresh", F.lit(True)).unionByName(seen.withColumn("fresh", F.lit(False))))
    index.append(decided.where("fresh"))  # from files: what was decided doesn't change with the index
    return join_groups(digests, decided, "digest", "group_size").select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        (F.col("_id") == F.col("keep_id")).alias("kept"), "digest")


def new_index(spark: SparkSession, id_type: str = "bigint") -> DigestIndex:
    """An empty index of its own in the session's warehouse folder."""
    name = "text_digests_" + new_run_id().replace("-", "_").lower()
    return DigestIndex(spark, name, f"{output_root(spark)}/{name}", id_type)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays in the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return deduplicate(docs, new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
