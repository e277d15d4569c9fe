"""Documents of research decisions and replaced patients. All people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from unirecord.operators.documents import replaced_patient, research_consent
from unirecord.plans import research


def test_consent_has_what_fhir_requires(spark):
    rows = spark.createDataFrame([('8 "é"', "deny", dt.date(2021, 3, 4)), ("81", "permit", None)],
                                 "ipp_canonique string, provision_type string, decision_date date")
    deny, permit = (json.loads(r[0]) for r in rows.select(research_consent()).collect())
    for document in (deny, permit):
        assert {"resourceType", "id", "status", "scope", "category", "policyRule", "patient"} <= set(document)
        assert len(document["id"]) == 64 and document["scope"]["coding"][0]["code"] == "research"
    assert deny["patient"]["reference"] == 'Patient/8 "é"' and deny["dateTime"] == "2021-03-04"
    assert "dateTime" not in permit and permit["provision"] == {"type": "permit"} and deny["id"] != permit["id"]


def test_replaced_patient_links_to_the_replacing_one(spark):
    rows = spark.createDataFrame([("81", "82")], "ipp string, replaced_by string")
    assert rows.select(replaced_patient()).first()[0] == (
        '{"resourceType":"Patient","id":"81","active":false,"link":[{"other":{"reference":"Patient/82"},"type":"replaced-by"}]}')


def test_population_follows_each_patients_last_decision_of_a_month(spark):
    day = dt.date
    rows = [("1", None, True), ("1", day(2020, 3, 5), False), ("1", day(2020, 3, 9), None), ("2", day(2020, 1, 31), False),
            ("3", None, None), ("4", day(2020, 3, 1), True)]
    decisions = spark.createDataFrame(rows, "ipp_canonique string, current_from date, opposition_recherche boolean")
    assert sorted(tuple(r) for r in research.population_by_month(decisions).collect()) == [
        (day(2020, 1, 31), 1, 1, 1), (day(2020, 2, 29), 1, 1, 1), (day(2020, 3, 31), 1, 1, 2)]
    assert research.population_by_month(decisions.where("current_from is null")).count() == 0
