"""Ingest raw comma-separated extracts into all-text tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.sources.extracts import EXTRACTS, read_csv_extract


def ingest_extracts(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read each extract (table name -> CSV path) with its header; every column is text.

    Required columns are checked against the header before any data is read.
    """
    return {name: read_csv_extract(spark, path, EXTRACTS[name]) for name, path in paths.items()}


def ingest_report(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per ingested table: rows and columns read."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit(name).alias("table_name"), "rows_read", F.lit(len(df.columns)).alias("columns_read"))
        for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
