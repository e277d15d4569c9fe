"""Small invented extracts for unit tests. All names, ids and dates are made up."""

from __future__ import annotations

import datetime as dt

from unirecord.sources.extracts import EXTRACTS

LANDED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def extract(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` from dicts; missing columns are null, loaded_at defaults."""
    e = EXTRACTS[table]
    tuples = [tuple(r.get(c) for c in e.columns) + (r.get("loaded_at", LANDED),) for r in rows]
    return spark.createDataFrame(tuples, e.schema())


def records(spark, rows):
    return extract(spark, "patient_records", rows)


def lifecycle(spark, rows):
    return extract(spark, "ipp_lifecycle", rows)


def addresses(spark, rows):
    return extract(spark, "address_history", rows)


def optouts(spark, rows):
    return extract(spark, "research_optouts", rows)
