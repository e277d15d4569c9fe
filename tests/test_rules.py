"""Cleaning rules on invented values, including the awkward cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from unirecord.functions import (
    blank_to_null,
    flatten_given_names,
    normalize_family_name,
    normalize_status,
    opt_out_flag,
    parse_date,
    recode_gender,
    whole_years_between,
)
from unirecord.functions.codes import opt_out_token
from unirecord.functions.dates import date_layout
from unirecord.functions.json import pack_json


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_sentinels(spark):
    values = [None, "", "   ", "NULL", " null ", "NuLl", " 2020-01-01 ", "\t", " x ", "a b"]
    assert _apply(spark, blank_to_null, values) == [
        None, None, None, None, None, None, "2020-01-01", "\t", " x ", "a b"]
    # Applying the rule twice changes nothing.
    once = _apply(spark, blank_to_null, values)
    assert _apply(spark, blank_to_null, once) == once



def test_parse_dates(spark):
    values = ["1985-03-12", "12/03/1985", "09-01-1973", "1965/09/30", "09/01/1973",
              " 1985-03-12", "1985-03-12 ", "1985-3-12", "12/3/1985", "12/03/85", "1985-03-12 10:00",
              "31/02/1990", "00/00/0000", "inconnu", "19850312", "03/31/1985", "0000-01-01", "15/06/0000", None]
    got = _apply(spark, parse_date, values)
    assert got[:5] == [dt.date(1985, 3, 12), dt.date(1985, 3, 12), dt.date(1973, 1, 9),
                       dt.date(1965, 9, 30), dt.date(1973, 1, 9)]
    assert got[5:] == [None] * 14


def test_date_layout(spark):
    values = [None, " ", "null", "1985-03-12", "12/03/1985", "12-03-1985", "1985/03/12", "31/02/1990"]
    assert _apply(spark, date_layout, values) == [
        "null", "blank", "blank", "yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd", "invalid"]


def test_normalize_status(spark):
    values = ["ACTIF", " Actif ", "actif", "DÉPRÉCIÉ", " déprécié ", "DEPRÉCIE", "Déprécié", None]
    got = _apply(spark, normalize_status, values)
    assert got == ["ACTIF"] * 3 + ["DEPRECIE"] * 4 + [None]
    assert _apply(spark, normalize_status, got) == got


def test_family_name(spark):
    values = ["  martin ", "el amrani", "Straße", "élodie", "NULL", None]
    got = _apply(spark, normalize_family_name, values)
    assert got == ["MARTIN", "EL AMRANI", "STRASSE", "ÉLODIE", "NULL", None]
    assert _apply(spark, normalize_family_name, got) == got


def test_given_names(spark):
    values = ['["Marie","Claire"]', '["Marie ","Claire"]', '[ "Lou" , "Ma" ]', "[]", '["Anne-Cl', None]
    assert _apply(spark, flatten_given_names, values) == [
        "Marie,Claire", "Marie ,Claire", "Lou , Ma", "", "Anne-Cl", None]


def test_gender(spark):
    values = ["M", " h ", "Homme", "male", "1", "F", "femme", "FEMALE", "2", " f ", "X", "U", "3",
              "inconnu", "", None, "Mâle"]
    assert _apply(spark, recode_gender, values) == (
        ["male"] * 5 + ["female"] * 5 + ["unknown"] * 7)


def test_opt_out_flag_and_token(spark):
    values = ["O", "oui ", "TRUE", "1", "Opposé", "OPPOSE", "N", " non", "false", "0",
              "Opposée", "peut-être", "?", "", None, "OpposÃ©"]
    assert _apply(spark, opt_out_flag, values) == [True] * 6 + [False] * 4 + [None] * 6
    assert _apply(spark, opt_out_token, [" oui ", None, "  "]) == ["oui", None, ""]


def test_whole_years_between(spark):
    df = spark.createDataFrame([
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28), 20),
        (dt.date(2000, 2, 29), dt.date(2021, 3, 1), 21),
        (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24),
        (dt.date(1985, 3, 12), dt.date(1985, 3, 11), -1),
        (dt.date(2000, 6, 15), dt.date(1990, 3, 1), -10),
        (dt.date(2000, 3, 1), dt.date(1990, 6, 15), -9),
    ], "a date, b date, want int")
    for r in df.select(whole_years_between("a", "b").alias("got"), "want").collect():
        assert r.got == r.want


def test_pack_json_omits_nulls_keeps_empty_and_escapes(spark):
    # Invented address text with quotes, backslash, a newline and accents.
    df = spark.createDataFrame([('12 "rue" \\ de\nla Paix', None, "", "Évry")], "a string, b string, c string, d string")
    got = df.select(pack_json("a", "b", "c", "d")).first()[0]
    assert got == '{"a":"12 \\"rue\\" \\\\ de\\nla Paix","c":"","d":"Évry"}'
    empty = spark.createDataFrame([(None,)], "a string").select(pack_json("a")).first()[0]
    assert empty == "{}"
