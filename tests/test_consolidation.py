"""Id resolution, survivorship, picks and enrichment on invented patients."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from frames import addresses, lifecycle, optouts, records
from unirecord.operators import consolidation as C
from unirecord.operators.identity import canonical_id_map, resolve_ids
from unirecord.operators.standardize import standardize_patients


def _map(spark, rows):
    return canonical_id_map(lifecycle(spark, rows))


def test_one_hop_map_semantics(spark):
    m = _map(spark, [
        {"ipp": "A1", "statut": "ACTIF"},
        {"ipp": "B1", "statut": " déprécié ", "ipp_principal": "A1"},
        {"ipp": "C1", "statut": "DEPRECIE", "ipp_principal": "B1"},          # chain: one hop only
        {"ipp": "X", "statut": "DEPRECIE", "ipp_principal": "Y"},            # two ids retired into
        {"ipp": "Y", "statut": "DÉPRÉCIÉ", "ipp_principal": "X"},            # each other swap
        {"ipp": "A2", "statut": "ACTIF", "ipp_principal": "Z"},             # active: principal ignored
        {"ipp": "B2", "statut": "DEPRECIE", "ipp_principal": "  "},         # blank: itself
        {"ipp": "B3", "statut": "DEPRECIE", "ipp_principal": " A3 "},       # padded: kept padded
        {"ipp": "B4", "statut": "DEPRECIE", "ipp_principal": "NULL"},       # the text NULL is an id
        {"ipp": "B5", "statut": None, "ipp_principal": "A5"},
    ])
    got = {r.ipp_source: (r.ipp_canonique, r.statut_nettoye) for r in m.collect()}
    assert got == {"A1": ("A1", "ACTIF"), "B1": ("A1", "DEPRECIE"), "C1": ("B1", "DEPRECIE"),
                   "X": ("Y", "DEPRECIE"), "Y": ("X", "DEPRECIE"), "A2": ("A2", "ACTIF"),
                   "B2": ("B2", "DEPRECIE"), "B3": (" A3 ", "DEPRECIE"), "B4": ("NULL", "DEPRECIE"),
                   "B5": ("B5", None)}


def test_resolve_multiplies_on_conflicting_principals(spark):
    m = _map(spark, [{"ipp": "B", "statut": "DEPRECIE", "ipp_principal": "A1"},
                     {"ipp": "B", "statut": "DEPRECIE", "ipp_principal": "A2"}])
    r = resolve_ids(records(spark, [{"ipp": "B"}, {"ipp": "U"}, {"ipp": None}]), m)
    got = sorted((x.ipp, x.ipp_canonique, x.statut_nettoye) for x in r.collect() if x.ipp)
    assert got == [("B", "A1", "DEPRECIE"), ("B", "A2", "DEPRECIE"), ("U", "U", None)]
    assert r.where(F.col("ipp").isNull()).first().ipp_canonique is None


def test_survivorship_order(spark):
    m = _map(spark, [{"ipp": "A", "statut": "ACTIF"}, {"ipp": "R", "statut": "DEPRECIE", "ipp_principal": "A"}])
    rows = [
        {"ipp": "R", "nom_naissance": "RETIRED"},                                  # retired ranks last
        {"ipp": "A", "nom_naissance": "CLOSED", "date_fin_validite": "2099-12-31"},  # any end demotes
        {"ipp": "A", "nom_naissance": "OPEN", "date_fin_validite": " null "},
        {"ipp": "A", "nom_naissance": "OPEN", "prenoms": '["Marie ","Claire"]', "date_fin_validite": ""},
        {"ipp": "A", "nom_naissance": "OPEN", "prenoms": '["Marie","Claire"]'},
        {"ipp": None, "nom_naissance": "N1"}, {"ipp": None, "nom_naissance": "N2"},
    ]
    s = C.survivorship(C.standardized_resolved(records(spark, rows), m)).collect()
    by_key = {r.ipp_canonique: r for r in s}
    assert set(by_key) == {"A", None}
    assert by_key["A"].nom_naissance_norm == "OPEN"
    assert by_key["A"].prenoms_norm == "Marie,Claire"
    assert by_key[None].nom_naissance_norm == "N2"


def test_missing_optional_columns_get_typed_defaults(spark):
    df = records(spark, [{"ipp": "A"}]).drop("nom_naissance", "prenoms", "date_naissance", "date_deces", "sexe")
    out = standardize_patients(df)
    row = out.first()
    assert row.gender_fhir == "unknown" and row.nom_naissance_norm is None and row.date_deces_norm is None
    types = dict(out.dtypes)
    assert types["date_naissance_norm"] == "date" and types["prenoms_norm"] == "string"


def test_current_address_prefers_latest_start_then_own_id(spark):
    m = _map(spark, [{"ipp": "R", "statut": "DEPRECIE", "ipp_principal": "A"}])
    a = addresses(spark, [
        {"ipp": "A", "ligne_adresse": "old", "date_debut": "2010-01-01"},
        {"ipp": "R", "ligne_adresse": "alias", "date_debut": "2020-01-01"},
        {"ipp": "A", "ligne_adresse": "own", "date_debut": "01/01/2020"},
        {"ipp": "A", "ligne_adresse": "closed", "date_debut": "2021-01-01", "date_fin": "2021-06-01"},
        {"ipp": "A", "ligne_adresse": "blank end", "date_debut": "junk", "date_fin": " NULL "},
    ])
    got = C.current_address(a, m).first()
    assert json.loads(got.adresse_json)["ligne_adresse"] == "own"


def test_current_opt_out_blank_answer_erases_objection(spark):
    m = _map(spark, [])
    o = optouts(spark, [
        {"ipp": "A", "opposition": "oui", "date_recueil": "2019-01-01"},
        {"ipp": "A", "opposition": "peut-être", "date_recueil": "2020-01-01"},
        {"ipp": "B", "opposition": "non", "date_recueil": "2020-01-01"},
        {"ipp": "B", "opposition": "O", "date_recueil": "01/01/2020"},
        {"ipp": "C", "opposition": "N", "date_recueil": None},
    ])
    got = {r.ipp_canonique: r for r in C.current_opt_out(o, m).collect()}
    assert got["A"].opposition_recherche is None and got["A"].opposition_recherche_raw == "peut-être"
    assert got["B"].opposition_recherche is True          # on a tie an objection wins
    assert got["C"].opposition_recherche is False and got["C"].date_recueil_opposition is None


def test_master_keeps_patients_and_null_group_gets_no_sides(spark):
    life = lifecycle(spark, [{"ipp": "A", "statut": "ACTIF"}])
    recs = records(spark, [{"ipp": "A", "nom_naissance": "X", "date_deces": "15/04/2023"}, {"ipp": None}, {"ipp": None}])
    addr = addresses(spark, [{"ipp": "A", "ligne_adresse": "1 rue"}, {"ipp": None, "ligne_adresse": "2 rue"},
                             {"ipp": "Z", "ligne_adresse": "orphan"}])
    opt = optouts(spark, [{"ipp": None, "opposition": "O"}, {"ipp": "Z", "opposition": "O"}])
    m = {r.ipp_canonique: r for r in C.patient_master(recs, life, addr, opt).collect()}
    assert set(m) == {"A", None}
    assert m[None].adresse_json is None and m[None].opposition_recherche is None
    doc = json.loads(m["A"].patient_fhir_json)
    assert doc["deceasedDateTime"] == "2023-04-15" and doc["name"][0]["given"] == [None]
    assert list(doc) == ["resourceType", "id", "identifier", "name", "gender", "deceasedDateTime"]


def test_empty_inputs_give_empty_master_with_schema(spark):
    out = C.patient_master(records(spark, []), lifecycle(spark, []), addresses(spark, []), optouts(spark, []))
    assert out.count() == 0
    assert out.columns == list(C.MASTER_COLUMNS)


def test_result_does_not_depend_on_partitioning(spark):
    life = lifecycle(spark, [{"ipp": f"R{i}", "statut": "DEPRECIE", "ipp_principal": f"A{i % 7}"} for i in range(40)])
    recs = records(spark, [{"ipp": f"{p}{i % 9}", "nom_naissance": f"N{i % 3}", "sexe": "M"}
                           for i in range(60) for p in ("A", "R")])
    addr = addresses(spark, [{"ipp": f"A{i % 7}", "ligne_adresse": f"{i} rue", "date_debut": "2020-01-01"}
                             for i in range(30)])
    opt = optouts(spark, [{"ipp": f"R{i % 11}", "opposition": "O" if i % 2 else "N", "date_recueil": "2021-01-01"}
                          for i in range(30)])
    base = sorted(map(tuple, C.patient_master(recs, life, addr, opt).collect()), key=str)
    shuffled = sorted(map(tuple, C.patient_master(recs.repartition(7), life.repartition(3),
                                                   addr.repartition(5), opt.repartition(4)).collect()), key=str)
    assert base == shuffled
