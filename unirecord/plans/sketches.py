"""Cheap estimates and reproducible samples at very large scale.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary that Spark
merges map-side, so neither shuffles the values themselves. The review sample is a hash test
per patient: reproducible, independent per patient, and computed without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.operators import consolidation as C
from unirecord.operators.identity import canonical_id_map, resolve_ids
from unirecord.plans.master import patient_master_frame
from unirecord.sources.extracts import read_extract

K = "ipp_canonique"

# Relative standard deviation of the distinct-count sketch: 3 standard deviations stay
# under 5% with a wide margin.
DISTINCT_RSD = 0.01
QUANTILE_PROBABILITIES = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)
# Rank error of the quantile summary is about n / accuracy; 1% of n needs accuracy >= 100.
QUANTILE_ACCURACY = 10_000
SAMPLE_RATE_PER_10K = 100
SAMPLE_SEED = 20_240_101


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct canonical patients among identity records."""
    records = read_extract(spark, folder, "patient_records").select("ipp").distinct()  # a hot id shrinks to a row a task
    resolved = resolve_ids(records, canonical_id_map(read_extract(spark, folder, "ipp_lifecycle")))
    return resolved.agg(F.approx_count_distinct(K, DISTINCT_RSD).cast("double").alias("estimate"))


def birth_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and deciles of canonical patients' birth dates."""
    records = read_extract(spark, folder, "patient_records")
    survivors = C.survivors_of(
        records, canonical_id_map(read_extract(spark, folder, "ipp_lifecycle")))
    days = survivors.where(F.col(K).isNotNull() & F.col("date_naissance_norm").isNotNull()).select(
        F.unix_date("date_naissance_norm").alias("d"))
    probs = F.array(*[F.lit(q) for q in QUANTILE_PROBABILITIES])
    summary = days.agg(F.percentile_approx("d", probs, QUANTILE_ACCURACY).alias("qs"),
                       F.count(F.lit(1)).alias("n"))
    pairs = summary.where(F.col("n") > 0).select(F.explode(F.arrays_zip(probs.alias("q"), F.col("qs").alias("v"))).alias("p"))
    return pairs.select(F.col("p.q").cast("double").alias("q"),
                        F.date_from_unix_date(F.col("p.v")).alias("birth_date"))


def in_review_sample(key: F.Column, per_10k: int = SAMPLE_RATE_PER_10K, seed: int = SAMPLE_SEED) -> F.Column:
    """True for a reproducible pseudo-random ``per_10k`` in 10,000 of keys, decided per key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000)) < per_10k


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of master patients for manual identity review."""
    m = patient_master_frame(spark, folder)
    return m.where(F.col(K).isNotNull() & in_review_sample(F.col(K)))
