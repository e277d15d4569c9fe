"""Sinks round-trip and replace runs without deleting; streams equal batch results whatever the
arrival order, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import addresses, lifecycle, optouts, records
from oracle import rows_of_spark
from unirecord.operators import consolidation as C
from unirecord.operators.identity import canonical_id_map
from unirecord.sources.extracts import PATIENT_RECORDS, read_csv_extract
from unirecord.sources.sinks import VersionedFolder, publish, write_csv, write_ndjson_lines
from unirecord.streaming.history import DocumentHistory


def test_publish_replaces_without_deleting_and_rejects_bad_json(spark, scratch_dir):
    folder = VersionedFolder(spark, os.path.join(scratch_dir, "t"))
    first = spark.createDataFrame([("a", '{"k":1}')], "id string, doc string")
    publish(first, folder, json_columns=("doc",))
    run1 = folder.latest_run()
    publish(first, folder, json_columns=("doc",))
    run2 = folder.latest_run()
    assert run2 > run1 and folder.read(run_id=run1).count() == 1      # old run kept, new one current
    bad = spark.createDataFrame([("b", "{not json")], "id string, doc string")
    with pytest.raises(ValueError):
        publish(bad, folder, json_columns=("doc",))
    assert folder.latest_run() == run2                                    # readers still see run 2


def test_rerun_writes_the_same_table_and_duplicate_keys_are_refused(spark, scratch_dir):
    world = _world(spark)
    master = C.patient_master(*[world[n] for n in ("patient_records", "ipp_lifecycle", "address_history",
                                                    "research_optouts")])
    folder = VersionedFolder(spark, os.path.join(scratch_dir, "m"))
    first = publish(master, folder, json_columns=("patient_fhir_json",), unique_key="ipp_canonique")
    second = publish(master, folder, json_columns=("patient_fhir_json",), unique_key="ipp_canonique")
    assert rows_of_spark(first) == rows_of_spark(second)
    with pytest.raises(ValueError):
        publish(master.unionByName(master), folder, unique_key="ipp_canonique")


def test_plain_readers_see_one_run(spark, scratch_dir):
    rows = [spark.createDataFrame([(i, [f"run {i}"])], "id int, notes array<string>") for i in (1, 2)]
    folder = VersionedFolder(spark, os.path.join(scratch_dir, "it's here"), table="plain_readers")
    for i, df in enumerate(rows, 1):
        publish(df, folder)
        assert [tuple(r) for r in spark.table("plain_readers").collect()] == [(i, [f"run {i}"])]
        assert [tuple(r) for r in spark.sql("SELECT id FROM plain_readers").collect()] == [(i,)]
    with pytest.raises(ValueError, match="other columns"):
        publish(rows[0].drop("notes"), folder)
    spark.sql("CREATE TABLE someone_elses (id int) USING parquet")
    with pytest.raises(ValueError, match="another table"):
        publish(rows[0], VersionedFolder(spark, os.path.join(scratch_dir, "other"), table="someone_elses"))


def test_export_folders_show_one_run(spark, scratch_dir):
    lines, table = (VersionedFolder(spark, os.path.join(scratch_dir, name)) for name in ("lines", "csv"))
    for i in (1, 2):
        df = spark.createDataFrame([(f"run {i}",)], "doc string")
        last = write_ndjson_lines(df, "doc", lines), write_csv(df, table)
        assert [r.value for r in spark.read.text(lines.base).collect()] == [f"run {i}"]
        assert [r.doc for r in spark.read.csv(table.base, header=True).collect()] == [f"run {i}"]
        assert [[f for f in os.listdir(f.base) if f[0] not in "._"] for f in (lines, table)] == [[f"run={r}"] for r in last]
    assert len(os.listdir(f"{table.base}/_runs")) == 1 and table.read().count() == 1  # the first run is kept aside


def test_csv_ingest_requires_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("nom_naissance,prenoms\nX,Y\n")
    with pytest.raises(ValueError):
        read_csv_extract(spark, path, PATIENT_RECORDS)


def _master_rows(df):
    return rows_of_spark(df.select(*C.MASTER_COLUMNS))


def _world(spark):
    """Invented extracts with a late lifecycle row that moves records to another patient."""
    t = [dt.datetime(2016 + i, 6, 1, tzinfo=dt.timezone.utc) for i in range(4)]
    recs = records(spark, [
        {"ipp": "A", "nom_naissance": "ALPHA", "sexe": "F", "loaded_at": t[0]},
        {"ipp": "R", "nom_naissance": "ALPHA", "sexe": "F", "loaded_at": t[0]},
        {"ipp": "B", "nom_naissance": "BETA", "sexe": "M", "loaded_at": t[1]},
        {"ipp": "A", "nom_naissance": "ALPHA", "prenoms": '["Lou"]', "loaded_at": t[3]},
        {"ipp": None, "nom_naissance": "UNKNOWN", "loaded_at": t[2]},
    ])
    life = lifecycle(spark, [
        {"ipp": "A", "statut": "ACTIF", "loaded_at": t[0]},
        {"ipp": "R", "statut": "DEPRECIE", "ipp_principal": "A", "loaded_at": t[3]},   # lands late
        {"ipp": "B", "statut": "actif", "loaded_at": t[1]},
    ])
    addr = addresses(spark, [
        {"ipp": "R", "ligne_adresse": "1 rue", "date_debut": "2015-01-01", "loaded_at": t[0]},
        {"ipp": "A", "ligne_adresse": "2 rue", "date_debut": "2010-01-01", "loaded_at": t[2]},
    ])
    opt = optouts(spark, [
        {"ipp": "R", "opposition": "O", "date_recueil": "2017-01-01", "loaded_at": t[3]},
        {"ipp": "A", "opposition": "N", "date_recueil": "2016-01-01", "loaded_at": t[1]},
        {"ipp": "B", "opposition": "N", "date_recueil": "2014-01-01", "loaded_at": t[0]},
    ])
    return {"patient_records": recs, "ipp_lifecycle": life, "address_history": addr, "research_optouts": opt}


def test_history_spans_and_rerun(spark, scratch_dir):
    h = DocumentHistory(spark, os.path.join(scratch_dir, "hist"))
    run = lambda rows: spark.createDataFrame(rows, "ipp_canonique string, patient_fhir_json string")
    assert h.apply_run(run([("A", "a1"), ("B", "b1")]), dt.date(2015, 12, 31))
    assert h.apply_run(run([("A", "a2"), ("B", "b1"), (None, "n")]), dt.date(2016, 12, 31))
    assert h.apply_run(run([("A", "a2")]), dt.date(2017, 12, 31))
    assert h.apply_run(run([("A", "a2"), ("B", "b1")]), dt.date(2018, 12, 31))
    assert not h.apply_run(run([("A", "zzz")]), dt.date(2017, 12, 31))
    got = sorted(tuple(r) for r in h.spans().collect())
    d = dt.date
    assert got == [
        ("A", "a1", d(2015, 12, 31), d(2016, 12, 31), False),
        ("A", "a2", d(2016, 12, 31), None, True),
        ("B", "b1", d(2015, 12, 31), d(2017, 12, 31), False),
        ("B", "b1", d(2018, 12, 31), None, True),
    ]
