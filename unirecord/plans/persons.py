"""Jobs on real persons: which identifiers belong to one, and one record for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unirecord.operators import consolidation as C
from unirecord.operators import persons as P
from unirecord.operators.admissions import match_admissions
from unirecord.operators.identity import canonical_id_map
from unirecord.operators.slips import divide_mixed_records, misspelt_duplicates
from unirecord.plans import sqlparts as S
from unirecord.plans.identity import MERGE_EDGES_SQL
from unirecord.session import cut_lineage
from unirecord.sources.extracts import read_extract
from unirecord.sources.sinks import publish, target_folder


def person_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every identifier with the person it belongs to, duplicates that nobody merged included."""
    return P.resolve_persons(read_extract(spark, folder, "patient_records"), read_extract(spark, folder, "ipp_lifecycle"))


def person_golden_record(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write one record per person, with each field from the best record that has it, replacing the last run."""
    records, lifecycle = read_extract(spark, folder, "patient_records"), read_extract(spark, folder, "ipp_lifecycle")
    persons = cut_lineage(P.resolve_persons(records, lifecycle))
    return publish(P.golden_records(records, lifecycle, persons), target_folder(spark, "person_golden_record", out),
                   unique_key="person_id")


_PLACEHOLDER = f"'{P.PLACEHOLDER_ID}'"
_GIVEN_KEY = "upper(replace(replace(replace(prenoms_norm, ' ', ''), ',', ''), '-', ''))"

_PERSON_CTES = f"""
{MERGE_EDGES_SQL},
merges AS (SELECT src AS a, dst AS b FROM e WHERE src <> {_PLACEHOLDER} AND dst <> {_PLACEHOLDER}),
details AS (
  SELECT DISTINCT ipp, nom_naissance_norm AS n, {_GIVEN_KEY} AS g, date_naissance_norm AS d, gender_fhir AS s
  FROM (SELECT ipp, {S.STANDARDIZED_COLUMNS} FROM patient_records)
  WHERE ipp <> {_PLACEHOLDER} AND NOT {S.blank('nom_naissance_norm')} AND NOT {S.blank(_GIVEN_KEY)}
    AND date_naissance_norm IS NOT NULL AND gender_fhir <> 'unknown'
),
matches AS (SELECT ipp AS a, min(ipp) OVER (PARTITION BY n, g, d, s) AS b FROM details),
nodes AS (SELECT v FROM (SELECT ipp AS v FROM patient_records UNION SELECT ipp FROM ipp_lifecycle UNION SELECT b FROM merges)
          WHERE v IS NOT NULL AND v <> {_PLACEHOLDER}),
m AS (SELECT a, b FROM merges UNION SELECT b, a FROM merges),
u AS (SELECT * FROM m UNION SELECT a, b FROM matches UNION SELECT b, a FROM matches),
by_merge(a, b) AS (SELECT v, v FROM nodes UNION SELECT r.a, m.b FROM by_merge r JOIN m ON r.b = m.a),
by_any(a, b) AS (SELECT v, v FROM nodes UNION SELECT r.a, u.b FROM by_any r JOIN u ON r.b = u.a),
persons AS (
  SELECT x.a AS ipp, x.person_id, count(*) OVER (PARTITION BY person_id) AS ids, x.n > y.n AS has_unmerged
  FROM (SELECT a, min(b) AS person_id, count(*) AS n FROM by_any GROUP BY a) x
  JOIN (SELECT a, count(*) AS n FROM by_merge GROUP BY a) y ON x.a = y.a
)
"""

PERSON_RESOLUTION_SQL = f"WITH RECURSIVE {_PERSON_CTES} SELECT * FROM persons"


def _best(column: str, known: str) -> str:
    return f"first({column} ORDER BY rn) FILTER (WHERE {known})"


_FIELDS = {
    "nom_naissance_norm": f"NOT {S.blank('nom_naissance_norm')}",
    "prenoms_norm": f"NOT {S.blank('prenoms_norm')}",
    "date_naissance_norm": "date_naissance_norm IS NOT NULL",
    "date_deces_norm": "date_deces_norm IS NOT NULL",
    "gender_fhir": "gender_fhir <> 'unknown'",
}

PERSON_GOLDEN_RECORD_SQL = f"""
WITH RECURSIVE {_PERSON_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY {S.SURVIVOR_ORDER}) AS rn
  FROM (
    SELECT r.ipp, r.date_fin_validite, p.person_id, l.statut_nettoye, {S.STANDARDIZED_COLUMNS}
    FROM patient_records r JOIN persons p ON r.ipp = p.ipp
    LEFT JOIN (SELECT ipp, max('ACTIF') AS statut_nettoye FROM ipp_lifecycle WHERE {S.status('statut')} = 'ACTIF' GROUP BY ipp) l
      ON r.ipp = l.ipp)
),
best AS (
  SELECT person_id, first(ipp ORDER BY rn) AS ipp,
         {", ".join(f"{_best(c, k)} AS {c}, {_best('ipp', k)} AS from_{c}" for c, k in _FIELDS.items())}
  FROM ranked GROUP BY person_id
)
SELECT person_id, ipp, nom_naissance_norm, prenoms_norm, date_naissance_norm, date_deces_norm,
       coalesce(gender_fhir, 'unknown') AS gender_fhir,
       list_sort(list_distinct(list_filter([{", ".join(f"from_{c}" for c in _FIELDS)}], lambda x: x IS NOT NULL AND x <> ipp))) AS filled_from
FROM best
"""


def unidentified_admission_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The details of unidentified admissions, with the known patients they probably belong to."""
    records = read_extract(spark, folder, "patient_records")
    return match_admissions(records, C.survivors_of(records, canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))))


UNIDENTIFIED_ADMISSION_MATCHES_SQL = f"""
WITH {S.SURVIVOR_CTES},
cases AS (
  SELECT nom_naissance_norm, {_GIVEN_KEY} AS given_key, date_naissance_norm, gender_fhir, count(*) AS records
  FROM (SELECT {S.STANDARDIZED_COLUMNS} FROM patient_records WHERE ipp = {_PLACEHOLDER}) GROUP BY ALL
),
known AS (SELECT *, {_GIVEN_KEY} AS k FROM survivors WHERE ipp_canonique <> {_PLACEHOLDER})
SELECT c.nom_naissance_norm, c.given_key, c.date_naissance_norm, c.gender_fhir, c.records, count(s.ipp_canonique) AS candidates,
       CASE WHEN count(s.ipp_canonique) = 1 THEN min(s.ipp_canonique) END AS ipp_canonique
FROM cases c LEFT JOIN known s
  ON c.date_naissance_norm = s.date_naissance_norm AND c.gender_fhir = s.gender_fhir AND c.gender_fhir <> 'unknown'
 AND ((c.nom_naissance_norm = s.nom_naissance_norm AND NOT {S.blank('c.nom_naissance_norm')})
      OR (c.given_key = s.k AND NOT {S.blank('c.given_key')}))
GROUP BY ALL
"""


def misspelt_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of patients who are probably one person entered twice, with a slip in the surname or the birth date."""
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    return misspelt_duplicates(C.survivors_of(read_extract(spark, folder, "patient_records"), id_map))


MISSPELT_DUPLICATE_PATIENTS_SQL = f"""
WITH {S.SURVIVOR_CTES},
p AS (
  SELECT ipp_canonique AS id, nom_naissance_norm AS n, {_GIVEN_KEY} AS g, date_naissance_norm AS d, gender_fhir AS s
  FROM survivors
  WHERE ipp_canonique <> {_PLACEHOLDER} AND NOT {S.blank('nom_naissance_norm')} AND NOT {S.blank(_GIVEN_KEY)}
    AND date_naissance_norm IS NOT NULL AND gender_fhir <> 'unknown'
)
SELECT a.id AS id_a, b.id AS id_b, CASE WHEN a.n = b.n THEN 'birth_date' ELSE 'surname' END AS slip
FROM p a JOIN p b ON a.g = b.g AND a.s = b.s AND a.id < b.id
WHERE (a.d = b.d AND a.n <> b.n AND len(list_filter(range(1, greatest(length(a.n), length(b.n)) + 1), lambda i:
         a.n[1:i - 1] = b.n[1:i - 1]
         AND (a.n[i + 1:] = b.n[i + 1:] OR a.n[i + 1:] = b.n[i:] OR a.n[i:] = b.n[i + 1:]
              OR (a.n[i:i] = b.n[i + 1:i + 1] AND a.n[i + 1:i + 1] = b.n[i:i] AND a.n[i + 2:] = b.n[i + 2:])))) > 0)
   OR (a.n = b.n AND a.d <> b.d AND year(a.d) = year(b.d) AND month(a.d) = day(b.d) AND day(a.d) = month(b.d))
"""


def mixed_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers that hold the records of different people, divided into those people, to undo wrong merges."""
    return divide_mixed_records(read_extract(spark, folder, "patient_records"),
                                canonical_id_map(read_extract(spark, folder, "ipp_lifecycle")))


MIXED_PATIENT_RECORDS_SQL = f"""
WITH RECURSIVE id_map AS ({S.ID_MAP}),
i AS (
  SELECT DISTINCT ipp_canonique AS k, ipp, nom_naissance_norm AS n, {_GIVEN_KEY} AS g, date_naissance_norm AS d
  FROM (SELECT r.*, {S.STANDARDIZED_COLUMNS} FROM ({S.resolved('patient_records')}) r)
  WHERE ipp <> {_PLACEHOLDER} AND ipp_canonique <> {_PLACEHOLDER} AND NOT {S.blank('nom_naissance_norm')}
    AND NOT {S.blank(_GIVEN_KEY)} AND date_naissance_norm IS NOT NULL
),
x AS (SELECT k, n, g, d, row_number() OVER (ORDER BY k, n, g, d) AS v FROM (SELECT DISTINCT k, n, g, d FROM i)),
u AS (SELECT a.v AS a, b.v AS b FROM x a JOIN x b ON a.k = b.k
      WHERE (a.n = b.n)::INTEGER + (a.g = b.g)::INTEGER + (a.d = b.d)::INTEGER >= 2),
reach(a, b) AS (SELECT a, b FROM u UNION SELECT r.a, u.b FROM reach r JOIN u ON r.b = u.a),
person AS (SELECT a AS v, min(b) AS p FROM reach GROUP BY a),
placed AS (SELECT i.*, p, row_number() OVER (PARTITION BY i.k ORDER BY i.ipp, i.n, i.g, i.d) AS rn
         FROM i JOIN x USING (k, n, g, d) JOIN person USING (v)),
firsts AS (SELECT *, min(rn) OVER (PARTITION BY k, p) AS first_rn FROM placed),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY k ORDER BY first_rn) AS person_no FROM firsts)
SELECT k AS ipp_canonique, ipp, n AS nom_naissance_norm, g AS given_key, d AS date_naissance_norm, person_no::INTEGER AS person_no
FROM numbered QUALIFY max(person_no) OVER (PARTITION BY k) > 1
"""
