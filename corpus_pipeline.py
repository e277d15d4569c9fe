"""Clean a corpus for language-model training: each stage works on what the stages before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from unirecord.llm.byte_bpe import RANKS_FILE, encode_documents
from unirecord.llm.decontamination import contamination
from unirecord.llm.exact_dedup import deduplicate, new_index
from unirecord.llm.jaccard_join import link_documents
from unirecord.llm.language_id import UNDETERMINED, identify, train, with_letters
from unirecord.session import new_run_id, output_root


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no language: empty ones and those without a letter.

    Where no document has a ``lang`` to learn from, texts with letters stay all the same.
    """
    model = train(docs)
    if not model.labels:
        return _keep(docs, with_letters(docs))
    found = identify(docs, model)
    return _keep(docs, found.where(found["lang_pred"] != UNDETERMINED))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one row of those repeated with the same id and text."""
    return _keep(docs, deduplicate(docs, new_index(spark)).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths or more of their five-word shingles."""
    return _keep(docs, link_documents(docs, n=5, percent=80).where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    tests = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, contamination(docs, tests).where("NOT contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark)}/corpus_{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
