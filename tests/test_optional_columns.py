"""The master builds from extracts that lack any optional column."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from unirecord.plans import master, quality
from unirecord.sources.extracts import EXTRACTS, MissingColumnError, read_extract


def test_master_without_any_optional_column(spark, scratch_dir):
    source = f"{data_root()}/sf0.001"
    for name, extract in EXTRACTS.items():
        spark.read.parquet(f"{source}/{name}.parquet").drop(*extract.optional).write.parquet(f"{scratch_dir}/{name}.parquet")
    built = master.patient_master_frame(spark, scratch_dir)
    assert built.count() == master.patient_master_frame(spark, source).count()
    assert master.current_opt_out(spark, scratch_dir).count() > 0


def test_a_missing_required_column_is_named(spark, scratch_dir):
    spark.createDataFrame([("1",)], "ipp string").write.parquet(f"{scratch_dir}/ipp_lifecycle.parquet")
    with pytest.raises(MissingColumnError, match="statut"):
        read_extract(spark, scratch_dir, "ipp_lifecycle")


def test_quality_report_has_a_row_for_each_column_of_empty_extracts(spark, scratch_dir):
    for name, extract in EXTRACTS.items():
        spark.createDataFrame([], extract.schema()).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = quality.data_quality_report(spark, scratch_dir).collect()
    assert len(rows) == sum(len(extract.columns) for extract in EXTRACTS.values())
    assert all(r.total_rows == r.null_count == r.distinct_values == 0 for r in rows)
