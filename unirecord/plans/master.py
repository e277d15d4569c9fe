"""The patient master job and each of its steps as a standalone job.

Every function reads the extracts of ``folder`` and returns a lazy DataFrame; nothing is
collected. The ``*_SQL`` constants restate each result in DuckDB SQL over views named after
the four tables, for cross-engine checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.functions.codes import normalize_status as _status, opt_out_flag, opt_out_token, recode_gender as _gender
from unirecord.functions.dates import parse_date
from unirecord.functions.text import blank_to_null, flatten_given_names as _given, normalize_family_name as _family
from unirecord.operators import consolidation as C
from unirecord.operators.documents import address_json, fhir_patient
from unirecord.operators.identity import canonical_id_map as _id_map, resolve_ids as _resolve
from unirecord.operators.selection import best_per_key, open_period_filter as _open
from unirecord.operators.standardize import STANDARD_NAMES, standardize_patients as _standardize
from unirecord.plans import sqlparts as S
from unirecord.sources.extracts import read_extract


def _read(spark, folder, name):
    return read_extract(spark, folder, name)


# ---------------------------------------------------------------- cleaning rules, per row

def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-validity text with blanks and ``NULL`` placeholders turned into null."""
    df = _read(spark, folder, "patient_records")
    return df.select("ipp", "date_fin_validite",
                     blank_to_null("date_fin_validite").alias("validity_end_clean"))


NULL_SENTINELS_SQL = f"""
SELECT ipp, date_fin_validite, {S.blank_to_null('date_fin_validite')} AS validity_end_clean
FROM patient_records
"""


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Birth and death dates parsed from four accepted layouts; anything else is null."""
    df = _read(spark, folder, "patient_records")
    return df.select("ipp", "date_naissance", "date_deces",
                     parse_date("date_naissance").alias("birth_date"),
                     parse_date("date_deces").alias("death_date"))


PARSE_DATES_SQL = f"""
SELECT ipp, date_naissance, date_deces, {S.parse_date('date_naissance')} AS birth_date,
       {S.parse_date('date_deces')} AS death_date
FROM patient_records
"""


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle status codes cleaned to a comparable upper-case form."""
    df = _read(spark, folder, "ipp_lifecycle")
    return df.select("ipp", "statut", _status("statut").alias("statut_nettoye"))


NORMALIZE_STATUS_SQL = f"SELECT ipp, statut, {S.status('statut')} AS statut_nettoye FROM ipp_lifecycle"


def normalize_family_name(spark: SparkSession, folder: str) -> DataFrame:
    """Birth surnames trimmed and upper-cased."""
    df = _read(spark, folder, "patient_records")
    return df.select("ipp", "nom_naissance", _family("nom_naissance").alias("nom_naissance_norm"))


NORMALIZE_FAMILY_NAME_SQL = f"""
SELECT ipp, nom_naissance, {S.family_name('nom_naissance')} AS nom_naissance_norm FROM patient_records
"""


def flatten_given_names(spark: SparkSession, folder: str) -> DataFrame:
    """Given-name array text flattened to one comma-joined string."""
    df = _read(spark, folder, "patient_records")
    return df.select("ipp", "prenoms", _given("prenoms").alias("prenoms_norm"))


FLATTEN_GIVEN_NAMES_SQL = f"""
SELECT ipp, prenoms, {S.given_names('prenoms')} AS prenoms_norm FROM patient_records
"""


def recode_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Raw gender codes mapped to male, female or unknown."""
    df = _read(spark, folder, "patient_records")
    return df.select("ipp", "sexe", _gender("sexe").alias("gender_fhir"))


RECODE_GENDER_SQL = f"SELECT ipp, sexe, {S.gender('sexe')} AS gender_fhir FROM patient_records"


def recode_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    """Research objection answers as a three-valued flag, with the trimmed raw token."""
    df = _read(spark, folder, "research_optouts")
    return df.select("ipp", "opposition", "date_recueil",
                     opt_out_flag("opposition").alias("opposition_recherche"),
                     opt_out_token("opposition").alias("opposition_recherche_raw"))


RECODE_OPT_OUT_SQL = f"""
SELECT ipp, opposition, date_recueil, {S.opt_out_flag('opposition')} AS opposition_recherche,
       {S.trim('opposition')} AS opposition_recherche_raw
FROM research_optouts
"""


def open_period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Address periods that are still open (blank end date), all columns unchanged."""
    return _open(_read(spark, folder, "address_history"))


OPEN_PERIOD_FILTER_SQL = f"SELECT * FROM address_history WHERE {S.blank('date_fin')}"


def standardize_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Every identity record with standardised surname, given names, dates and gender."""
    return _standardize(_read(spark, folder, "patient_records")).select("ipp", *STANDARD_NAMES)


STANDARDIZE_PATIENTS_SQL = f"SELECT ipp, {S.STANDARDIZED_COLUMNS} FROM patient_records"


def standardize_without_optional(records: DataFrame) -> DataFrame:
    """Standardise records from a source that may lack optional columns (typed defaults)."""
    return _standardize(records).select("ipp", *STANDARD_NAMES)


def pack_address_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each address row's raw content as one compact JSON object."""
    return _read(spark, folder, "address_history").select("ipp", address_json().alias("adresse_json"))


PACK_ADDRESS_JSON_SQL = f"SELECT ipp, {S.ADDRESS_JSON} AS adresse_json FROM address_history"


# ---------------------------------------------------------------- identifiers

def canonical_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every lifecycle id mapped one hop to the id it was merged into, with cleaned status."""
    return _id_map(_read(spark, folder, "ipp_lifecycle"))


CANONICAL_ID_MAP_SQL = S.ID_MAP


def resolve_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Identity records with their one-hop canonical id and cleaned status."""
    records = _read(spark, folder, "patient_records").select("ipp", "loaded_at")
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    return _resolve(records, id_map).select("ipp", "loaded_at", "ipp_canonique", "statut_nettoye")


RESOLVE_IDS_SQL = f"""
WITH id_map AS ({S.ID_MAP})
SELECT t.ipp, t.loaded_at, coalesce(m.ipp_canonique, t.ipp) AS ipp_canonique, m.statut_nettoye
FROM patient_records t LEFT JOIN id_map m ON t.ipp = m.ipp_source
"""


# ---------------------------------------------------------------- picks and compositions

def _survivors(spark, folder):
    records = _read(spark, folder, "patient_records")
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    return C.survivors_of(records, id_map)


def survivorship(spark: SparkSession, folder: str) -> DataFrame:
    """One standardised identity record per canonical patient, by a fixed preference order."""
    return _survivors(spark, folder).select(*C.SURVIVOR_COLUMNS)


SURVIVORSHIP_SQL = f"""
WITH {S.SURVIVOR_CTES}
SELECT ipp_canonique, ipp, nom_naissance_norm, prenoms_norm, date_naissance_norm, date_deces_norm,
       gender_fhir
FROM survivors
"""


def current_address(spark: SparkSession, folder: str) -> DataFrame:
    """One current (open) address per canonical patient, packed as JSON."""
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    return C.current_address(_read(spark, folder, "address_history"), id_map)


CURRENT_ADDRESS_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_ADDRESS_CTES}
SELECT ipp_canonique, adresse_json FROM current_addr
"""


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The kept open address row itself, one per canonical patient."""
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    rows = C.current_address_rows(_read(spark, folder, "address_history"), id_map)
    return rows.select(
        "ipp_canonique", "ipp", "ligne_adresse", "code_postal", "ville", "pays", "type_adresse",
        "date_debut", "date_fin")


DEDUP_BY_KEY_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_ADDRESS_CTES}
SELECT ipp_canonique, ipp, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin
FROM current_addr
"""


def current_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    """The latest research decision per canonical patient: flag, raw token and date."""
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    return C.current_opt_out(_read(spark, folder, "research_optouts"), id_map)


CURRENT_OPT_OUT_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_OPT_OUT_CTES}
SELECT ipp_canonique, opposition_recherche, opposition_recherche_raw, date_recueil_opposition
FROM current_opt
"""


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest research decision row per raw patient id, without id resolution."""
    df = _read(spark, folder, "research_optouts").withColumn("decision_date", parse_date("date_recueil"))
    order = [F.col("decision_date").desc_nulls_last(), F.col("opposition").desc_nulls_last(),
             F.col("date_recueil").desc_nulls_last()]
    return best_per_key(df, "ipp", order).select("ipp", "opposition", "date_recueil", "decision_date")


LATEST_PER_KEY_SQL = f"""
SELECT ipp, opposition, date_recueil, decision_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ipp ORDER BY decision_date DESC NULLS LAST,
         opposition DESC NULLS LAST, date_recueil DESC NULLS LAST) AS rn
  FROM (SELECT *, {S.parse_date('date_recueil')} AS decision_date FROM research_optouts)
) WHERE rn = 1
"""


def fhir_patient_json(spark: SparkSession, folder: str) -> DataFrame:
    """The simplified FHIR Patient document of each surviving record."""
    return _survivors(spark, folder).select("ipp_canonique", fhir_patient().alias("patient_fhir_json"))


FHIR_PATIENT_JSON_SQL = f"""
WITH {S.SURVIVOR_CTES}
SELECT ipp_canonique, {S.fhir_patient()} AS patient_fhir_json FROM survivors
"""


def _master_parts(spark, folder):
    id_map = _id_map(_read(spark, folder, "ipp_lifecycle"))
    records = _read(spark, folder, "patient_records")
    survivors = C.survivors_of(records, id_map)
    addresses = C.current_address(_read(spark, folder, "address_history"), id_map)
    decisions = C.current_opt_out(_read(spark, folder, "research_optouts"), id_map)
    return survivors, addresses, decisions


def enrich_left(spark: SparkSession, folder: str) -> DataFrame:
    """Current address and research decision attached to each survivor, one row each."""
    survivors, addresses, decisions = _master_parts(spark, folder)
    from unirecord.operators.selection import enrich_left as _enrich
    return _enrich(survivors.select("ipp_canonique"), "ipp_canonique", addresses, decisions)


ENRICH_LEFT_SQL = f"""
WITH {S.MASTER_CTES}
SELECT ipp_canonique, adresse_json, opposition_recherche, opposition_recherche_raw,
       date_recueil_opposition
FROM master
"""


def patient_master_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The patient master as a lazy DataFrame (no write)."""
    return C.assemble_master(*_master_parts(spark, folder))


PATIENT_MASTER_SQL = f"WITH {S.MASTER_CTES} SELECT * FROM master"
