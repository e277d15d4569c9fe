"""Address jobs: standardised address rows for matching and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.operators.addresses import (
    postcode_kind,
    standardize_city,
    standardize_country,
    standardize_line,
    standardize_postcode,
)
from unirecord.sources.extracts import read_extract


def standardize_addresses(addresses: DataFrame) -> DataFrame:
    """Every address row with raw columns kept and standardised ones added, with a match key."""
    std = addresses.withColumns({
        "line_std": standardize_line(F.col("ligne_adresse")),
        "postcode_std": standardize_postcode(F.col("code_postal"), F.col("pays")),
        "postcode_kind": postcode_kind(F.col("code_postal"), F.col("pays")),
        "city_std": standardize_city(F.col("ville")),
        "country_std": F.coalesce(standardize_country(F.col("pays")),
                                  F.when(postcode_kind(F.col("code_postal"), F.col("pays")).startswith("french"), F.lit("FRANCE"))),
    })
    return std.withColumn("address_key", F.concat_ws("|", "line_std", "postcode_std", "city_std", "country_std"))


def address_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised address lines, postcodes, cities and countries of the address history."""
    return standardize_addresses(read_extract(spark, folder, "address_history")).select(
        "ipp", "ligne_adresse", "code_postal", "ville", "pays", "line_std", "postcode_std", "postcode_kind",
        "city_std", "country_std", "address_key")


def shared_address_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical patients whose standardised current address is shared with other patients.

    One row per such patient with the address key and how many patients share it: a source of
    candidates for duplicate review (same person under several ids) and of collective homes.
    Built from per-address counts joined back to patients, so a busy address never turns into
    pairs of patients.
    """
    from unirecord.operators import consolidation as C
    from unirecord.operators.identity import canonical_id_map

    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    current = C.current_address_rows(read_extract(spark, folder, "address_history"), id_map)
    keyed = standardize_addresses(current.where(F.col("ipp_canonique").isNotNull())).where(
        F.col("line_std").isNotNull() & F.col("postcode_std").isNotNull())
    counts = keyed.groupBy(F.col("address_key").alias("k")).agg(F.count(F.lit(1)).alias("patients_at_address"))
    shared = counts.where(F.col("patients_at_address") >= 2)
    return (keyed.join(shared, keyed["address_key"] == shared["k"])
            .select("address_key", "ipp_canonique", "patients_at_address"))


def address_history_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """For each retired id filed under a canonical patient, whether the latest address period
    under that id agrees with the patient's current address, both standardised.

    One row per (canonical patient, alias id having address rows): the alias's latest period
    (by parsed start, then its standardised key), the current address key (null when the
    patient has no open address) and ``agrees``. Disagreements point at moves that were never
    carried over, or at ids merged into the wrong patient.
    """
    from unirecord.functions.dates import parse_date
    from unirecord.operators import consolidation as C
    from unirecord.operators.identity import canonical_id_map, resolve_ids
    from unirecord.operators.selection import best_per_key

    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    history = read_extract(spark, folder, "address_history")
    aliases = standardize_addresses(resolve_ids(history, id_map).where(
        F.col("ipp").isNotNull() & F.col("ipp_canonique").isNotNull() & (F.col("ipp") != F.col("ipp_canonique"))))
    latest = best_per_key(aliases, ["ipp_canonique", "ipp"],
                          [parse_date("date_debut").desc_nulls_last(), F.col("address_key").desc()])
    current = standardize_addresses(C.current_address_rows(history, id_map).where(F.col("ipp_canonique").isNotNull()))
    cur = current.select(F.col("ipp_canonique").alias("ck"), F.col("address_key").alias("current_address_key"))
    joined = latest.join(cur, latest["ipp_canonique"] == cur["ck"], "left")
    return joined.select(
        "ipp_canonique", F.col("ipp").alias("alias_ipp"), F.col("address_key").alias("alias_address_key"),
        "current_address_key",
        F.coalesce(F.col("address_key") == F.col("current_address_key"), F.lit(False)).alias("agrees"))
