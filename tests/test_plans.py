"""Physical plans: built-in expressions only, pre-shuffle top-1 limits, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

from conftest import data_root
from unirecord.plans import analytics, master, quality


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_master_runs_without_python_and_limits_before_shuffles(spark):
    plan = _plan(master.patient_master_frame(spark, os.path.join(data_root(), "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    # Survivorship, current address and current decision each keep their best row per key in
    # every map task before the exchange, and again after it.
    assert plan.count("WindowGroupLimit") >= 6


def test_scans_read_only_needed_columns(spark):
    plan = _plan(master.recode_gender(spark, os.path.join(data_root(), "sf0.001")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("nom_naissance" not in line and "sexe" in line for line in read_schema)


def test_summary_is_one_pass_aggregate(spark):
    plan = _plan(analytics.master_summary(spark, os.path.join(data_root(), "sf0.001")))
    assert "HashAggregate" in plan and "Python" not in plan


def test_survivors_shuffle_records_once_when_the_map_is_not_broadcast(spark):
    """With a large id map (no broadcast), records move once by raw id; the join reuses that
    partitioning and only per-id winners are exchanged by canonical id."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    previous_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(master.survivorship(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", previous_aqe)
    exchanges = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(exchanges) == 3, exchanges
    assert sum("hashpartitioning(ipp#" in line for line in exchanges) == 1
    assert sum("hashpartitioning(ipp_canonique#" in line for line in exchanges) == 1


def test_jobs_that_only_ask_which_patients_exist_read_only_ids(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for df in (quality.orphan_optouts(spark, folder), quality.orphan_addresses(spark, folder),
               analytics.research_eligible_patients(spark, folder)):
        scans = _plan(df).split("Scan parquet")
        records = [s for s in scans if "patient_records.parquet" in s]
        assert records and all("ReadSchema: struct<ipp:string>" in s for s in records)
    assert not any("address_history.parquet" in s for s in scans)
