"""Match unidentified admissions, all filed under one placeholder identifier, to known patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.operators.identity import CANONICAL_ID
from unirecord.operators.persons import DETAILS, PLACEHOLDER_ID, given_key, has_value, real_id
from unirecord.operators.standardize import standardize_patients


def _name_keys(df: DataFrame) -> DataFrame:
    """Each row once for its surname, once for its given names and once, with sign -1, for both.

    Names that say nothing give no key, and neither do rows without a birth date or gender. An empty
    ``family`` or ``given`` means that the key leaves it open.
    """
    def key(family, given, sign):
        return F.struct(family.alias("family"), given.alias("given"), F.lit(sign).alias("sign"))

    family, given, any_name = F.col("nom_naissance_norm"), F.col("given_key"), F.lit("")
    has_family, has_given = has_value("nom_naissance_norm"), has_value("given_key")
    keys = F.array_compact(F.array(F.when(has_family, key(family, any_name, 1)), F.when(has_given, key(any_name, given, 1)),
                                   F.when(has_family & has_given, key(family, given, -1))))
    known = df.where(has_value("date_naissance_norm") & has_value("gender_fhir"))
    return known.withColumn("key", F.explode(keys)).select("*", "key.*").drop("key")


def match_admissions(records: DataFrame, survivors: DataFrame) -> DataFrame:
    """Each distinct set of details among unidentified records, with the patients it may belong to.

    A candidate has the same birth date and gender, and the same surname or given names. Candidates are
    counted, never listed: those with the surname, plus those with the given names, minus those with both.
    Patients shrink to one row for each key before the join, so a very common birth date costs no more than
    others. ``ipp_canonique`` is the candidate where there is only one: then each of its keys has it as its
    smallest identifier.
    """
    unknown = standardize_patients(records.where(F.col("ipp") == PLACEHOLDER_ID)).withColumn("given_key", given_key())
    cases = unknown.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("records"))
    join_on = ["date_naissance_norm", "gender_fhir", "family", "given"]
    patients = (_name_keys(survivors.where(real_id(CANONICAL_ID)).withColumn("given_key", given_key()))
                .groupBy(*join_on).agg(F.count(F.lit(1)).alias("patients"), F.min(CANONICAL_ID).alias("first")))
    matched = _name_keys(cases).join(patients, join_on).select(
        *DETAILS, F.lit(0).alias("records"), (F.col("sign") * F.col("patients")).alias("patients"), "first")
    # Grouping brings cases and matches together with nulls as equal values, which a join would not.
    every = cases.select(*DETAILS, "records", F.lit(0).alias("patients"), F.lit(None).cast("string").alias("first")).unionByName(matched)
    counted = every.groupBy(*DETAILS).agg(F.sum("records").alias("records"), F.sum("patients").alias("candidates"),
                                          F.min("first").alias("first"))
    return counted.select(*DETAILS, "records", "candidates", F.when(F.col("candidates") == 1, F.col("first")).alias(CANONICAL_ID))
