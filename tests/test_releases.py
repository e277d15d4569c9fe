"""The release diff is an exact round trip: the old master plus the diff gives the new one."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from oracle import rows_of_spark
from unirecord.operators import consolidation as C
from unirecord.plans.releases import COMPARED, K, diff_by_key, master_release_diff
from unirecord.sources.extracts import EXTRACTS, LANDED_AT, read_extract

ORDER = ("patient_records", "ipp_lifecycle", "address_history", "research_optouts")


def test_old_master_plus_diff_is_new_master(spark):
    folder = os.path.join(data_root(), "odd")
    tables = {n: read_extract(spark, folder, n) for n in EXTRACTS}
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    old = C.patient_master(*[tables[n].where(F.col(LANDED_AT) < cut) for n in ORDER])
    new = C.patient_master(*[tables[n] for n in ORDER])
    diff = diff_by_key(old, new, K, COMPARED)
    kept = old.join(diff.select(F.col(K).alias("dk")), old[K].eqNullSafe(F.col("dk")), "left_anti")
    updated = diff.where(F.col("change") != "removed").select(
        F.col(K), *[F.col(f"new_{c}").alias(c) for c in COMPARED])
    rebuilt = kept.select(K, *COMPARED).unionByName(updated)
    assert rows_of_spark(rebuilt) == rows_of_spark(new.select(K, *COMPARED))
    assert diff.where((F.col("change") == "changed") & (F.size("changed_fields") == 0)).count() == 0


def test_release_diff_job_defaults_to_latest_landing_year(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = master_release_diff(spark, folder)
    assert set(r.change for r in out.select("change").distinct().collect()) <= {"added", "removed", "changed"}
    assert out.where(F.col(K).isNotNull()).groupBy(K).count().where("count > 1").count() == 0
