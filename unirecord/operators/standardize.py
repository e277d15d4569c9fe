"""Standardise identity records: surname, given names, dates and gender, keeping every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.functions.codes import GENDER_UNKNOWN, recode_gender
from unirecord.functions.dates import parse_date
from unirecord.functions.text import flatten_given_names, normalize_family_name

# Standardised output columns: (name, raw source column, rule, Spark type, default when absent).
STANDARD_COLUMNS = (
    ("nom_naissance_norm", "nom_naissance", normalize_family_name, "string", None),
    ("prenoms_norm", "prenoms", flatten_given_names, "string", None),
    ("date_naissance_norm", "date_naissance", parse_date, "date", None),
    ("date_deces_norm", "date_deces", parse_date, "date", None),
    ("gender_fhir", "sexe", recode_gender, "string", GENDER_UNKNOWN),
)
STANDARD_NAMES = tuple(c[0] for c in STANDARD_COLUMNS)


def standardize_patients(records: DataFrame) -> DataFrame:
    """Add the standardised columns to ``records`` in one projection; no row is dropped.

    Optional raw columns may be absent from a source: the matching output column is then a
    typed null (``unknown`` for gender) instead of an error.
    """
    present = set(records.columns)
    added = {}
    for name, source, rule, dtype, default in STANDARD_COLUMNS:
        if source in present:
            added[name] = rule(F.col(source))
        else:
            added[name] = F.lit(default).cast(dtype)
    return records.withColumns(added)
