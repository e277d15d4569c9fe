"""Release reports: what a period of landed rows changed in the patient master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.operators import consolidation as C
from unirecord.sources.extracts import EXTRACTS, LANDED_AT, read_extract

K = "ipp_canonique"
COMPARED = tuple(c for c in C.MASTER_COLUMNS if c != K)


def diff_by_key(old: DataFrame, new: DataFrame, key: str, columns) -> DataFrame:
    """Keys added, removed or changed between two tables with one row per key (null is a key).

    ``changed_fields`` lists the compared columns whose values differ (null equals null).
    """
    o = old.select(F.col(key).alias("__ok"), *[F.col(c).alias(f"old_{c}") for c in columns], F.lit(True).alias("__o"))
    n = new.select(F.col(key).alias("__nk"), *[F.col(c).alias(f"new_{c}") for c in columns], F.lit(True).alias("__n"))
    j = o.join(n, o["__ok"].eqNullSafe(n["__nk"]), "full")
    fields = F.filter(F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in columns]),
                      lambda x: x.isNotNull())
    change = (F.when(F.col("__o").isNull(), "added").when(F.col("__n").isNull(), "removed")
              .when(F.size(fields) > 0, "changed"))
    out = j.select(F.coalesce("__nk", "__ok").alias(key), change.alias("change"),
                   F.when(F.col("__o").isNotNull() & F.col("__n").isNotNull(), fields)
                   .otherwise(F.array().cast("array<string>")).alias("changed_fields"),
                   *[F.col(f"old_{c}") for c in columns], *[F.col(f"new_{c}") for c in columns])
    return out.where(F.col("change").isNotNull())


def master_release_diff(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """How the rows landed since ``since`` (default: 1 January of the latest landing year, UTC)
    changed the master: one row per canonical id added, removed or changed, with the fields
    that changed and the document before and after."""
    tables = {name: read_extract(spark, folder, name) for name in EXTRACTS}
    if since is None:
        latest = None
        for df in tables.values():
            y = df.agg(F.max(F.year(F.date_from_unix_date(
                F.floor(F.unix_micros(LANDED_AT) / F.lit(86_400_000_000)).cast("int"))))).first()[0]
            latest = y if latest is None or (y is not None and y > latest) else latest
        if latest is None:
            latest = dt.date.today().year
        since = dt.datetime(latest, 1, 1, tzinfo=dt.timezone.utc)
    cut = F.lit(since)
    before = {n: df.where(F.col(LANDED_AT) < cut) for n, df in tables.items()}
    order = ("patient_records", "ipp_lifecycle", "address_history", "research_optouts")
    old = C.patient_master(*[before[n] for n in order])
    new = C.patient_master(*[tables[n] for n in order])
    diff = diff_by_key(old, new, K, COMPARED)
    return diff.select(K, "change", "changed_fields", F.col("old_patient_fhir_json"), F.col("new_patient_fhir_json"))
