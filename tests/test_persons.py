"""Persons found by merges and equal details, and their golden records. All people are made up for the tests."""

from __future__ import annotations

import os

from conftest import data_root
from frames import lifecycle, records
from oracle import assert_same, duck
from pyspark.sql import functions as F

from unirecord.operators.persons import PLACEHOLDER_ID, golden_records, matching_links, resolve_persons
from unirecord.plans import persons


def person(ipp, name="ROUX", given='["Léa"]', born="1990-01-02", sex="F", **more):
    return {"ipp": ipp, "nom_naissance": name, "prenoms": given, "date_naissance": born, "sexe": sex} | more


def test_merges_and_equal_details_join_identifiers(spark):
    rows = records(spark, [
        person("81", given='["Léa","Zoé"]'), person("82", given='["LÉA", "Zoé"]', born="02/01/1990"),      # equal details
        person("83", name="PETIT"), person("84", name="PETIT", sex="?"), person("85", name=" null "), person("86", name=None),
        person(PLACEHOLDER_ID, given='["Léa","Zoé"]'), person(None), person("81", given='["Léa","Zoé"]')])
    merges = lifecycle(spark, [
        {"ipp": "71", "statut": "DEPRECIE", "ipp_principal": " 82 "}, {"ipp": "72", "statut": "DEPRECIE", "ipp_principal": "83"},
        {"ipp": "73", "statut": "DEPRECIE", "ipp_principal": PLACEHOLDER_ID}])
    got = {r.ipp: (r.person_id, r.ids, r.has_unmerged) for r in resolve_persons(rows, merges).collect()}
    assert got == {"71": ("71", 3, True), "81": ("71", 3, True), "82": ("71", 3, True), "72": ("72", 2, False), "83": ("72", 2, False),
                   "73": ("73", 1, False), "84": ("84", 1, False), "85": ("85", 1, False), "86": ("86", 1, False)}


def test_a_hundred_thousand_equal_records_give_as_many_links(spark):
    one = records(spark, [person("x")]).drop("ipp")
    many = spark.range(100_000).select(F.format_string("8%09d", "id").alias("ipp")).crossJoin(one)
    assert matching_links(many).count() == 99_999


def test_each_field_comes_from_the_best_record_that_has_it(spark):
    rows = records(spark, [
        person("80", name="", given=None, born="1990-01-02", sex="?"),
        person("71", name="ROUX", given='["Léa"]', born="1991-01-01", sex="F", date_fin_validite="2020-01-01"),
        person("72", name="LEROUX", given='["Léa"]', born=None, sex=None, date_deces="2021-05-06"),
        person("90", name=None, given=None, born=None, sex=None), person(PLACEHOLDER_ID)])
    merges = lifecycle(spark, [{"ipp": i, "statut": "DEPRECIE", "ipp_principal": "80"} for i in ("71", "72")]
                       + [{"ipp": "80", "statut": "ACTIF"}, {"ipp": "80", "statut": None}])
    for again in (rows, rows.union(rows).repartition(5)):
        got = {r.person_id: tuple(str(v) if v is not None and i in (4, 5) else v for i, v in enumerate(r))
               for r in golden_records(again, merges, resolve_persons(again, merges)).collect()}
        assert got == {"71": ("71", "80", "LEROUX", "Léa", "1990-01-02", "2021-05-06", "female", ["71", "72"]),
                       "90": ("90", "90", None, None, None, None, "unknown", [])}


def test_jobs_match_reference_sql(spark):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root(), folder)
        assert_same(persons.person_resolution(spark, path), duck(path), persons.PERSON_RESOLUTION_SQL)
        assert_same(persons.person_golden_record(spark, path), duck(path), persons.PERSON_GOLDEN_RECORD_SQL)
