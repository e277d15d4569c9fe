"""The de-identified research dataset. All people and the secrets are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import data_root
from oracle import duck, rows_of_duck, rows_of_spark

from unirecord.operators.deidentify import pseudonym, suppress_rare
from unirecord.plans import research

SECRET = b"made up for this test"
COLUMNS = ["decade", "gender", "area"]


def test_rare_areas_are_hidden_then_rare_rows_left_out(spark):
    rows = ([(1950, "male", "75")] * 5 + [(1950, "male", "13")] * 4 + [(1950, "male", None)]      # 4 + 1 without an area
            + [(1960, "male", "75")] * 5 + [(1960, "male", "13")] * 4                            # 4 stay too few
            + [(None, "female", "75")] * 3 + [(None, "female", "69")] * 2)                       # nulls are equal
    df = spark.createDataFrame(rows, "decade int, gender string, area string").repartition(4)
    got = Counter(tuple(r) for r in suppress_rare(df, COLUMNS, "area").collect())
    assert got == {(1950, "male", "75"): 5, (1950, "male", None): 5, (1960, "male", "75"): 5, (None, "female", None): 5}
    assert suppress_rare(df.limit(0), COLUMNS, "area").count() == 0


def test_pseudonyms_depend_on_the_secret_which_no_plan_shows(spark):
    ids = spark.createDataFrame([("8000000001",), ("8000000002",), (None,)], "ipp string")
    first, again, other = (ids.select(pseudonym("ipp", s).alias("p")) for s in (SECRET, SECRET, SECRET[::-1]))
    values = [[r.p for r in df.collect()] for df in (first, again, other)]
    assert values[0] == values[1] and values[0][2] is None
    assert len({*values[0], *values[2]}) == 5
    plan = first._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonym("ipp", b"short")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_released_details_match_reference_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    released = research.research_dataset_deidentified(spark, path, secret=SECRET)
    details = released.select("birth_decade", "gender_fhir", "postcode_area")
    assert rows_of_spark(details) == rows_of_duck(duck(path), research.RESEARCH_DETAILS_SQL)
    assert released.select("pseudonym").distinct().count() == released.count()
    assert released.where("pseudonym rlike '^[0-9]{10}$'").count() == 0
    assert released.groupBy(*details.columns).count().where("count < 5").count() == 0
