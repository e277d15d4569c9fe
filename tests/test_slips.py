"""Patients entered twice with a slip, and mixed records. All people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from frames import lifecycle, records
from pyspark.sql import functions as F

from unirecord.operators.consolidation import survivors_of
from unirecord.operators.identity import canonical_id_map
from unirecord.operators.persons import PLACEHOLDER_ID
from unirecord.operators.slips import _without_one_letter, compact, divide_mixed_records, misspelt_duplicates, misspelt_names


def one_slip(a: str, b: str) -> bool:
    """Whether adding, removing or replacing a character, or swapping two adjacent ones, turns a into b."""
    letters = set(a + b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[i + n:] for i in range(len(a) + 1) for c in letters for n in (0, 1)}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in made


def test_surname_slips_match_brute_force(spark):
    rnd = random.Random(4)
    names = sorted({"".join(rnd.choice("AÉB") for _ in range(rnd.randrange(1, 6))) for _ in range(90)} | {"😀A", "A😀", "A"})
    born = dt.date(1990, 1, 2)
    profiles = spark.createDataFrame([(n, "LEA", born, "female") for n in names],
                                     "nom_naissance_norm string, given_key string, date_naissance_norm date, gender_fhir string")
    got = [(r.nom_naissance_norm, r.other) for r in misspelt_names(profiles).collect()]
    want = {tuple(sorted(p, key=str.encode)) for p in itertools.combinations(names, 2) if one_slip(*p)}
    assert len(got) == len(set(got)) and set(got) == want


def person(ipp, name="ROUX", given='["Léa"]', born="1990-01-02", sex="F"):
    return {"ipp": ipp, "nom_naissance": name, "prenoms": given, "date_naissance": born, "sexe": sex}


def test_pairs_of_patients_with_one_slip(spark):
    rows = records(spark, [
        person("1"), person("2"), person("3", name="ROUS"), person("4", born="1990-02-01"), person("5", name="ROUS", born="1990-02-01"),
        person("6", name="ROU", sex="?"), person("7", name=" null "), person("8", born=None), person(PLACEHOLDER_ID, name="ROUXX"),
        person(None, name="ROUXX"), person("9", born="1990-13-01"), person("10", given='["Zoé"]', name="RUOX")])
    found = misspelt_duplicates(survivors_of(rows, canonical_id_map(lifecycle(spark, []))))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", "3", "surname"), ("1", "4", "birth_date"), ("2", "3", "surname"), ("2", "4", "birth_date"),
        ("3", "5", "birth_date"), ("4", "5", "surname")]


def test_mixed_records_are_divided_into_people(spark):
    merges = lifecycle(spark, [{"ipp": i, "statut": "DEPRECIE", "ipp_principal": "9"} for i in ("1", "2", "3")])
    rows = records(spark, [
        person("9"), person("1", name="PETIT"), person("2", name="PETIT", born="1991-01-01"),     # linked in a chain: one person
        person("3", name="BLANC", given='["Luc"]', born="1960-05-05"), person("9", name="BLANC", given='["Luc"]', born="1961-05-05"),
        person("2", given='["Ana"]', born="1950-01-01"), person("3", name=""),                    # too little in common; no surname
        person("7"), person("7", name="PETIT"), person(PLACEHOLDER_ID), person(PLACEHOLDER_ID, name="X", born="1950-01-01")])
    for again in (rows, rows.union(rows).repartition(5)):
        got = sorted((r.ipp, r.nom_naissance_norm, r.given_key, r.person_no) for r in divide_mixed_records(again, canonical_id_map(merges)).collect())
        assert got == [("1", "PETIT", "LÉA", 1), ("2", "PETIT", "LÉA", 1), ("2", "ROUX", "ANA", 2),
                       ("3", "BLANC", "LUC", 3), ("9", "BLANC", "LUC", 3), ("9", "ROUX", "LÉA", 1)]


def test_a_large_group_of_equal_profiles_is_compared_once(spark):
    one = records(spark, [person("x")]).drop("ipp")
    many = spark.range(20_000).select(F.format_string("8%09d", "id").alias("ipp")).crossJoin(one)
    rows = many.unionByName(records(spark, [person("1", name="ROUS")]).select(*many.columns))
    found = misspelt_duplicates(survivors_of(rows, canonical_id_map(lifecycle(spark, []))))
    assert found.count() == 20_000


def test_very_long_surnames_take_little_room(spark):
    long = "AB" * 2000
    slips = [long, long + "C", "C" + long[1:], long[:3000] + "BA" + long[3002:], long[:-2]]
    profiles = spark.createDataFrame([(n, "LEA", dt.date(1990, 1, 2), "female") for n in slips],
                                     "nom_naissance_norm string, given_key string, date_naissance_norm date, gender_fhir string")
    largest = profiles.select(F.inline(_without_one_letter("nom_naissance_norm"))).agg(F.max(F.length("rest"))).first()[0]
    assert largest == 64
    key = {r.key: r.name for r in profiles.select(F.col("nom_naissance_norm").alias("name"), compact("nom_naissance_norm").alias("key")).collect()}
    got = {frozenset((key[r.nom_naissance_norm], key[r.other])) for r in misspelt_names(profiles).collect()}
    assert got == {frozenset((long, n)) for n in slips[1:4]}
