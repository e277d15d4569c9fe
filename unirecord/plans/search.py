"""The search index of the patient API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unirecord.operators import consolidation as C
from unirecord.operators.identity import canonical_id_map
from unirecord.operators.search import search_entries, sorted_index
from unirecord.plans import sqlparts as S
from unirecord.plans.identity import SOURCE_ID_CROSSWALK_SQL, source_id_crosswalk
from unirecord.sources.extracts import read_extract
from unirecord.sources.sinks import publish, target_folder


def patient_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the index that finds patients by identifier, names, birth date or city.

    Former identifiers find the patient too. Look values up with ``operators.search.find_patients``.
    """
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    patients = C.survivors_of(read_extract(spark, folder, "patient_records"), id_map)
    addresses = C.current_address_rows(read_extract(spark, folder, "address_history"), id_map)
    identifiers = source_id_crosswalk(spark, folder).where("in_master")
    return publish(sorted_index(search_entries(patients, addresses, identifiers)), target_folder(spark, "patient_search_index", out))


def _fold(x: str) -> str:
    return f"trim(lower(strip_accents({x})), ' ')"


PATIENT_SEARCH_INDEX_SQL = f"""
WITH {S.SURVIVOR_CTES}, {S.CURRENT_ADDRESS_CTES}, crosswalk AS ({SOURCE_ID_CROSSWALK_SQL}),
entries AS (
  SELECT 'identifier' AS parameter, ipp_canonique AS value, ipp_canonique FROM survivors
  UNION SELECT 'identifier', ipp, ipp_canonique FROM crosswalk WHERE in_master
  UNION SELECT 'family', {_fold('nom_naissance_norm')}, ipp_canonique FROM survivors
  UNION SELECT 'given', {_fold('name')}, ipp_canonique
        FROM (SELECT unnest(string_split(prenoms_norm, ',')) AS name, ipp_canonique FROM survivors)
  UNION SELECT 'birthdate', strftime(date_naissance_norm, '%Y-%m-%d'), ipp_canonique FROM survivors
  UNION SELECT 'address-city', {_fold('ville')}, ipp_canonique FROM survivors JOIN current_addr USING (ipp_canonique)
)
SELECT parameter, value, ipp_canonique FROM entries WHERE ipp_canonique IS NOT NULL AND value <> ''
"""
