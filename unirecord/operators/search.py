"""An index of patients by what people search for, whatever the case and accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirecord.operators.identity import CANONICAL_ID

#: Search parameters whose values are compared without case and accents.
FOLDED = ("family", "given", "address-city")


def _fold_decomposed(c: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(c, r"\p{Mn}+", "")))


def fold(c: Column) -> Column:
    """Text in lower case, without accents (canonically decomposed, nonspacing marks removed) and outer spaces.

    Spark has no function that decomposes text. Only values beyond ASCII go through Python for it.
    """
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.astype("object").str.normalize("NFD") if texts.notna().any() else texts

    ascii_only = c.rlike(r"\A[\x00-\x7F]*\z")
    decomposed = F.pandas_udf(decompose, "string")(F.when(~ascii_only, c))
    return F.when(ascii_only, F.trim(F.lower(c))).otherwise(_fold_decomposed(decomposed))


def search_entries(patients: DataFrame, addresses: DataFrame, identifiers: DataFrame) -> DataFrame:
    """``parameter``, ``value``, ``ipp_canonique``: each value under which a patient is found, once.

    ``patients`` are surviving records, ``addresses`` the current address rows, and ``identifiers`` pairs of
    an identifier ``ipp`` and the patient it belongs to. Null and empty values give no entry.
    """
    def entry(parameter: str, value: Column) -> Column:
        return F.struct(F.lit(parameter).alias("parameter"), value.alias("value"))

    given = F.transform(F.split("prenoms_norm", ","), lambda name: entry("given", name))
    single = F.array(entry("identifier", F.col(CANONICAL_ID)), entry("family", F.col("nom_naissance_norm")),
                     entry("birthdate", F.date_format("date_naissance_norm", "yyyy-MM-dd")), entry("address-city", F.col("ville")))
    found = (patients.where(F.col(CANONICAL_ID).isNotNull()).join(addresses.select(CANONICAL_ID, "ville"), CANONICAL_ID, "left")
             .select(CANONICAL_ID, F.explode(F.concat(single, F.coalesce(given, F.array()))).alias("entry"))
             .select("entry.parameter", "entry.value", CANONICAL_ID))
    folded = F.col("parameter").isin(*FOLDED)
    found = found.withColumn("value", F.when(folded, fold(F.when(folded, F.col("value")))).otherwise(F.col("value")))
    aliases = identifiers.select(F.lit("identifier").alias("parameter"), F.col("ipp").alias("value"), CANONICAL_ID)
    return found.unionByName(aliases).where(F.col("value") != "").distinct()


def sorted_index(entries: DataFrame) -> DataFrame:
    """The entries in order, so that each file holds a narrow range and a lookup skips the others.

    Patients are part of the order: a very common name spreads over several tasks and files.
    """
    return entries.orderBy("parameter", "value", CANONICAL_ID)


def find_patients(index: DataFrame, parameter: str, text: str) -> DataFrame:
    """The patients with a value. The folded text is a constant, which Spark compares with the files' ranges."""
    value = F.lit(text)
    if parameter in FOLDED:
        value = _fold_decomposed(F.lit(unicodedata.normalize("NFD", text)))
    return index.where((F.col("parameter") == parameter) & (F.col("value") == value)).select(CANONICAL_ID)
