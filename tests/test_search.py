"""The patient search index, admissions without an identity, and the check of documents. All people are made up for the tests."""

from __future__ import annotations

import json
import random
import unicodedata

from frames import lifecycle, records
from pyspark.sql import functions as F

from unirecord.functions.json import has_empty_text, has_null_element
from unirecord.operators import consolidation as C
from unirecord.operators.admissions import match_admissions
from unirecord.operators.documents import patient_document_problems
from unirecord.operators.identity import canonical_id_map
from unirecord.operators.persons import PLACEHOLDER_ID
from unirecord.operators.search import find_patients, fold, search_entries, sorted_index
from unirecord.session import new_run_id


def test_folding_equals_decomposition_in_python(spark):
    texts = ["Zoé", "ZOÉ", " É ", "Ngô Đình", "ŒUVRE", "Iñaki-José", "", "abc", "ÅNGSTRÖM", "́", "한글", "a ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")

    def plain(t):
        return "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn").lower().strip(" ")

    assert [r[0] for r in df.select(fold(F.col("t"))).collect()] == [t if t is None else plain(t) for t in texts]


def test_patients_are_found_whatever_case_and_accents(spark, scratch_dir):
    patients = spark.createDataFrame(
        [("81", "LÉGER", "Zoé, Anne-Lou,,", "1990-01-02"), ("82", "LEGER", None, None), (None, "LEGER", "Zoé", None)],
        "ipp_canonique string, nom_naissance_norm string, prenoms_norm string, date_naissance_norm string")
    patients = patients.withColumn("date_naissance_norm", F.to_date("date_naissance_norm"))
    cities = spark.createDataFrame([("81", "Orléans "), ("99", "Lyon")], "ipp_canonique string, ville string")
    aliases = spark.createDataFrame([("71", "81"), ("81", "81")], "ipp string, ipp_canonique string")
    path = f"{scratch_dir}/{new_run_id()}"
    sorted_index(search_entries(patients, cities, aliases)).write.parquet(path)
    index = spark.read.parquet(path)

    def found(parameter, text):
        return sorted(r[0] for r in find_patients(index, parameter, text).collect())

    assert found("family", "léger") == found("family", " Leger") == ["81", "82"]
    assert found("given", "ZOÉ") == found("given", "anne-lou") == found("address-city", "orleans") == ["81"]
    assert found("identifier", "71") == found("identifier", "81") == found("birthdate", "1990-01-02") == ["81"]
    assert found("address-city", "lyon") == found("given", "") == []
    assert index.count() == 9
    plan = find_patients(index, "family", "Léger")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(value,leger)" in plan


def test_admissions_match_the_only_candidate(spark):
    def person(ipp, name, given, born="1990-01-02", sex="F"):
        return {"ipp": ipp, "nom_naissance": name, "prenoms": given, "date_naissance": born, "sexe": sex}

    rnd = random.Random(5)
    names, givens = ["ROUX", "PETIT", None, " null ", ""], ['["Léa"]', '["Anne","Lou"]', '["anne-lou"]', None, "[]"]
    rows = [person(f"8{i}", rnd.choice(names), rnd.choice(givens), rnd.choice(["1990-01-02", "1991-01-02", "?"]), rnd.choice("FMX"))
            for i in range(40)]
    rows += [r | {"ipp": PLACEHOLDER_ID} for r in rows[:25]] + [person(PLACEHOLDER_ID, "UNIQUE", None), person(None, "ROUX", None)]
    df = records(spark, rows)
    survivors = C.survivors_of(df, canonical_id_map(lifecycle(spark, [])))
    known = [r for r in survivors.collect() if r.ipp_canonique not in (None, PLACEHOLDER_ID)]

    def key(given):
        return given and given.upper().replace(" ", "").replace(",", "").replace("-", "")

    def same(a, b):
        return a is not None and a.strip(" ").upper() not in ("", "NULL") and a == b

    found = match_admissions(df, survivors).collect()
    assert sum(r.records for r in found) == 26
    assert len({r[:4] for r in found}) == len(found)
    for r in found:
        want = [k.ipp_canonique for k in known
                if r.date_naissance_norm and r.date_naissance_norm == k.date_naissance_norm
                and r.gender_fhir != "unknown" and r.gender_fhir == k.gender_fhir
                and (same(r.nom_naissance_norm, k.nom_naissance_norm) or same(r.given_key, key(k.prenoms_norm)))]
        assert (r.candidates, r.ipp_canonique) == (len(want), want[0] if len(want) == 1 else None)
    assert {r.candidates for r in found} >= {0, 1}


def _random_json(rnd, depth=0):
    kind = rnd.randrange(6 if depth < 4 else 4)
    if kind < 2:
        return rnd.choice(["", "a", '"', "\\", '\\"', '""', ',null', '[null]', '":"', "é\n"])
    if kind < 4:
        return rnd.choice([None, 1, True])
    parts = [_random_json(rnd, depth + 1) for _ in range(rnd.randrange(4))]
    return parts if kind == 4 else {rnd.choice(["", "k", '"', "null"]) + str(i) * rnd.randrange(2): p for i, p in enumerate(parts)}


def _values(value):
    """Every value in a JSON value, itself included, and whether an array holds it."""
    stack = [(value, False)]
    while stack:
        part, in_array = stack.pop()
        yield part, in_array
        if isinstance(part, (list, dict)):
            stack += [(p, isinstance(part, list)) for p in (part if isinstance(part, list) else part.values())]


def test_json_checks_at_any_depth_equal_a_walk_of_the_parsed_document(spark):
    rnd = random.Random(3)
    values = [{"v": _random_json(rnd)} for _ in range(3000)]
    texts = [json.dumps(v, separators=rnd.choice([(",", ":"), (", ", ": ")]), ensure_ascii=rnd.random() < 0.5) for v in values]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, doc string")
    for i, empty, null in df.select("i", has_empty_text(F.col("doc")), has_null_element(F.col("doc"))).collect():
        parts = list(_values(values[i]))
        assert empty == any(p == "" and isinstance(p, str) for p, _ in parts), texts[i]
        assert null == any(p is None and in_array for p, in_array in parts), texts[i]


def test_documents_are_rejected_with_every_problem_once(spark):
    docs = [('{"id":"8-a.B"}', []), ('{"name":[]}', ["missing_id"]), ('{"id":" 8"}', ["invalid_id"]), ('{"id":"8\\n"}', ["invalid_id"]),
            ('{"id":"' + "a" * 65 + '"}', ["invalid_id"]), ('{"id":"","n":[null,null,""]}', ["invalid_id", "null_element", "empty_string"])]
    df = spark.createDataFrame([(d,) for d, _ in docs], "doc string")
    assert [r[0] for r in df.select(patient_document_problems(F.col("doc"))).collect()] == [p for _, p in docs]
