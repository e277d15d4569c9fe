"""Jobs whose results are estimates, samples, repairs or models, checked against exact values,
brute force or held-out data."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_root
from oracle import duck
from unirecord.operators.linkage import fit_fellegi_sunter, linkage_weights
from unirecord.operators.profiling import repair_columns, repair_double_encoding
from unirecord.plans import linkage, master, quality, sketches


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_within_five_percent(spark, sf001):
    est = sketches.approx_distinct_patients(spark, sf001).first().estimate
    exact = duck(sf001).execute(
        f"WITH id_map AS ({master.S.ID_MAP}) SELECT count(DISTINCT coalesce(m.ipp_canonique, t.ipp)) "
        "FROM patient_records t LEFT JOIN id_map m ON t.ipp = m.ipp_source").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = sketches.birth_date_quantiles(spark, sf001).collect()
    vals = sorted(r[0] for r in duck(sf001).execute(
        f"WITH {master.S.SURVIVOR_CTES} SELECT date_naissance_norm FROM survivors "
        "WHERE ipp_canonique IS NOT NULL AND date_naissance_norm IS NOT NULL").fetchall())
    n = len(vals)
    assert sorted(r.q for r in got) == sorted(sketches.QUANTILE_PROBABILITIES)
    for r in got:
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.birth_date]
        assert ranks and min(ranks) - 0.01 * n <= r.q * n <= max(ranks) + 0.01 * n


def test_review_sample_is_reproducible_and_independent(spark, sf001):
    a = {r.ipp_canonique for r in sketches.review_sample(spark, sf001).collect()}
    b = {r.ipp_canonique for r in sketches.review_sample(spark, sf001).collect()}
    assert a == b and None not in a
    ids = spark.createDataFrame([(f"id{i}",) for i in range(200_000)], "k string")
    n = ids.where(sketches.in_review_sample(F.col("k"))).count()
    expected, spread = 0.01 * 200_000, 4 * (0.0099 * 200_000) ** 0.5
    assert abs(n - expected) <= spread
    # One key's choice does not depend on the others: a subset keeps exactly its own picks.
    sub = ids.where(F.col("k").endswith("7"))
    picked_sub = {r.k for r in sub.where(sketches.in_review_sample(F.col("k"))).collect()}
    picked_all = {r.k for r in ids.where(sketches.in_review_sample(F.col("k"))).collect() if r.k.endswith("7")}
    assert picked_sub == picked_all


def test_garbled_repair_matches_codec(spark):
    # Invented double-encoded values (UTF-8 read as Windows-1252) and clean ones.
    clean = ["Élodie", "Aïcha", "Opposé", "Straße", "Zoë ‘quoted’ – dash €", "plain", "Ğ"]
    garbled = [v.encode("utf-8").decode("cp1252", errors="strict") for v in clean[:-1]]
    values = clean + garbled + ["Ã", "Ã©Ã"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(repair_double_encoding(F.col("v"))).collect()]
    for v, r in zip(values, got):
        try:
            want = v.encode("cp1252").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            want = None
        assert r == want, v
    rows = quality.garbled_text_repair(spark, os.path.join(data_root(), "sf0.001")).collect()
    for r in rows:
        assert r.raw_value.encode("cp1252").decode("utf-8") == r.repaired_value != r.raw_value


def test_repair_columns_keeps_raw_and_flags_rows(spark):
    # Invented names, one double-encoded.
    df = spark.createDataFrame([("Ã‰lodie", "ok"), ("Anne", "BÃ©ziers")], "a string, b string")
    rows = repair_columns(df, ["a", "b"]).collect()
    assert [(r.a, r.a_raw, r.b, r.b_raw, r.repaired_columns) for r in rows] == [
        ("Élodie", "Ã‰lodie", "ok", "ok", ["a"]), ("Anne", "Anne", "Béziers", "BÃ©ziers", ["b"])]


def test_linkage_weights_recover_planted_duplicates(spark):
    # Invented people; every third one registered twice with the same name, date and gender.
    rows = []
    for i in range(600):
        person = (f"NAME{i % 97}", f"GIVEN{i % 89}", f"19{i % 90:02d}-0{1 + i % 9}-1{i % 10}", ["male", "female"][i % 2],
                  f"{10000 + (i * 7919) % 500:05d}")
        rows.append(person)
        if i % 3 == 0:
            rows.append(person[:4] + (None,))
    df = spark.createDataFrame(rows, "family_name string, given_names string, birth_date string, gender string, postcode string")
    w = {r["field"]: r for r in linkage_weights(df, ["family_name", "given_names", "birth_date", "gender", "postcode"])}
    assert w["birth_date"]["m_probability"] > 0.9 and w["family_name"]["m_probability"] > 0.9
    assert w["birth_date"]["agreement_weight"] > w["gender"]["agreement_weight"] > 0
    assert abs(w["family_name"]["match_proportion"] * w["family_name"]["pairs"] - 200) < 20


def test_duplicate_model_held_out_auc(spark, sf001):
    scored = linkage.duplicate_person_model(spark, sf001)
    test = scored.where(F.col("split") == "test")
    assert test.where(F.col("label") == 1).count() > 10
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc > 0.85


def test_shared_address_patients_matches_grouping_by_hand(spark):
    from collections import Counter

    from unirecord.operators import consolidation as C
    from unirecord.operators.identity import canonical_id_map
    from unirecord.plans.addresses import shared_address_patients, standardize_addresses
    from unirecord.sources.extracts import read_extract

    folder = os.path.join(data_root(), "odd")
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    current = C.current_address_rows(read_extract(spark, folder, "address_history"), id_map)
    rows = standardize_addresses(current).select("ipp_canonique", "line_std", "postcode_std", "address_key").collect()
    keep = [r for r in rows if r.ipp_canonique is not None and r.line_std is not None and r.postcode_std is not None]
    sizes = Counter(r.address_key for r in keep)
    want = Counter((r.address_key, r.ipp_canonique, sizes[r.address_key]) for r in keep if sizes[r.address_key] >= 2)
    got = Counter(tuple(r) for r in shared_address_patients(spark, folder).collect())
    assert got == want


def test_address_history_consistency_matches_pick_by_hand(spark):
    from unirecord.functions.dates import parse_date
    from unirecord.operators import consolidation as C
    from unirecord.operators.identity import canonical_id_map, resolve_ids
    from unirecord.plans.addresses import address_history_consistency, standardize_addresses
    from unirecord.sources.extracts import read_extract

    folder = os.path.join(data_root(), "odd")
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    history = read_extract(spark, folder, "address_history")
    rows = standardize_addresses(resolve_ids(history, id_map)).select(
        "ipp_canonique", "ipp", "address_key", parse_date("date_debut").alias("start")).collect()
    best = {}
    for r in rows:
        if r.ipp is None or r.ipp_canonique is None or r.ipp == r.ipp_canonique:
            continue
        rank = (r.start is not None, r.start or 0, r.address_key.encode("utf-8"))
        key = (r.ipp_canonique, r.ipp)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r.address_key)
    current = {r.ipp_canonique: r.address_key for r in standardize_addresses(
        C.current_address_rows(history, id_map)).collect() if r.ipp_canonique is not None}
    want = {(k, a, key, current.get(k), current.get(k) == key) for (k, a), (_, key) in best.items()}
    got = {tuple(r) for r in address_history_consistency(spark, folder).collect()}
    assert got == want and len(got) > 0


def test_fields_that_nearly_always_agree_keep_their_probability():
    # Of a million matches, 50 disagree in the first field and a tenth in the second; other pairs agree in neither by more than chance.
    patterns = {(1, 1): 899_950, (1, 0): 100_000, (0, 1): 50, (0, 0): 10**10}
    m, share = fit_fellegi_sunter(patterns, [1e-7, 1e-7])
    assert m[0] > 0.9995 and 0.88 < m[1] < 0.92
    assert share < 1.2e-4
    never, _ = fit_fellegi_sunter({(1, 1, 0): 1000, (0, 0, 0): 10**9}, [1e-6, 1e-6, 0.5])
    assert 0 < never[2] < 0.002
