"""Analytic jobs over the master and the extracts: summaries, decision audits, addresses,
deaths and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unirecord.functions.codes import opt_out_flag
from unirecord.functions.dates import parse_date, whole_years_between
from unirecord.functions.text import is_blank
from unirecord.operators import consolidation as C
from unirecord.operators.documents import address_json
from unirecord.operators.identity import canonical_id_map, resolve_ids
from unirecord.operators.periods import count_overlapping_pairs, valid_on
from unirecord.operators.selection import best_per_key
from unirecord.plans import sqlparts as S
from unirecord.plans.master import patient_master_frame
from unirecord.session import cut_lineage
from unirecord.sources.extracts import read_extract

K = "ipp_canonique"


def _read(spark, folder, name):
    return read_extract(spark, folder, name)


def _id_map(spark, folder):
    return canonical_id_map(_read(spark, folder, "ipp_lifecycle"))


def _survivors(spark, folder):
    records = _read(spark, folder, "patient_records")
    return C.survivors_of(records, _id_map(spark, folder))


# ---------------------------------------------------------------- master summaries

def master_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: patients by gender, with an address, and by research decision."""
    m = patient_master_frame(spark, folder)
    flag = F.col("opposition_recherche")
    return m.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("gender_fhir") == "male").alias("male"),
        F.count_if(F.col("gender_fhir") == "female").alias("female"),
        F.count_if(F.col("gender_fhir") == "unknown").alias("unknown"),
        F.count("adresse_json").alias("with_address"),
        F.count_if(flag).alias("opted_out"),
        F.count_if(~flag).alias("not_opted_out"),
        F.count_if(flag.isNull()).alias("no_decision"),
    )


MASTER_SUMMARY_SQL = f"""
WITH {S.MASTER_CTES}
SELECT count(*) AS patients, count(*) FILTER (WHERE gender_fhir = 'male') AS male,
       count(*) FILTER (WHERE gender_fhir = 'female') AS female,
       count(*) FILTER (WHERE gender_fhir = 'unknown') AS unknown,
       count(adresse_json) AS with_address,
       count(*) FILTER (WHERE opposition_recherche) AS opted_out,
       count(*) FILTER (WHERE NOT opposition_recherche) AS not_opted_out,
       count(*) FILTER (WHERE opposition_recherche IS NULL) AS no_decision
FROM master
"""


def research_eligible_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose current decision explicitly allows research use (flag exactly false)."""
    id_map = _id_map(spark, folder)
    decisions = C.current_opt_out(_read(spark, folder, "research_optouts"), id_map)
    return (decisions.where(F.col("opposition_recherche") == F.lit(False)).select(K, "date_recueil_opposition")
            .join(C.surviving_ids(_read(spark, folder, "patient_records"), id_map), K, "left_semi"))


RESEARCH_ELIGIBLE_PATIENTS_SQL = f"""
WITH {S.MASTER_CTES}
SELECT ipp_canonique, date_recueil_opposition FROM master
WHERE ipp_canonique IS NOT NULL AND opposition_recherche = false
"""


# ---------------------------------------------------------------- research decisions

def optout_decisions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions per collection year and resulting flag, with distinct patient ids."""
    df = _read(spark, folder, "research_optouts")
    return (df.groupBy(F.year(parse_date("date_recueil")).alias("decision_year"),
                       opt_out_flag("opposition").alias("flag"))
            .agg(F.count(F.lit(1)).alias("decisions"), F.count_distinct("ipp").alias("distinct_ids")))


OPTOUT_DECISIONS_BY_YEAR_SQL = f"""
SELECT year({S.parse_date('date_recueil')})::INTEGER AS decision_year, {S.opt_out_flag('opposition')} AS flag,
       count(*) AS decisions, count(DISTINCT ipp) AS distinct_ids
FROM research_optouts GROUP BY ALL
"""


def _resolved_decisions(spark, folder):
    return C.recoded_opt_outs(resolve_ids(_read(spark, folder, "research_optouts"), _id_map(spark, folder)))


def optout_erased_by_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose explicit objection is hidden by a later blank or unrecognised answer."""
    rows = _resolved_decisions(spark, folder)
    flag = F.col("opposition_recherche")
    objections = (rows.groupBy(K).agg(
        F.max(F.when(flag, F.col("date_recueil_opposition"))).alias("last_objection_date"),
        F.count_if(flag).alias("n_true")).where(F.col("n_true") > 0))
    current = best_per_key(rows, K, C.opt_out_order()).where(flag.isNull()).select(
        F.col(K).alias("ck"), F.col("opposition_recherche_raw").alias("current_raw"))
    joined = objections.join(current, objections[K].eqNullSafe(current["ck"]))
    return joined.select(K, "last_objection_date", "current_raw")


OPTOUT_ERASED_BY_BLANK_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_OPT_OUT_CTES},
obj AS (SELECT ipp_canonique, max(date_recueil_opposition) FILTER (WHERE opposition_recherche) AS last_objection_date,
               count(*) FILTER (WHERE opposition_recherche) AS n_true
        FROM decisions GROUP BY ipp_canonique)
SELECT o.ipp_canonique, o.last_objection_date, c.opposition_recherche_raw AS current_raw
FROM obj o JOIN current_opt c ON o.ipp_canonique IS NOT DISTINCT FROM c.ipp_canonique
WHERE o.n_true > 0 AND c.opposition_recherche IS NULL
"""


def optout_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with several decisions on their latest decision date, where tie-breaks decide."""
    rows = _resolved_decisions(spark, folder).where(F.col("date_recueil_opposition").isNotNull())
    per_day = rows.groupBy(K, F.col("date_recueil_opposition").alias("latest_date")).agg(
        F.count(F.lit(1)).alias("tied_rows"),
        F.count_distinct(F.coalesce(F.col("opposition_recherche").cast("string"), F.lit("null")))
        .cast("int").alias("distinct_flags"),
        (F.count_distinct("ipp") > 1).alias("mixed_ids"),
    )
    latest = best_per_key(per_day, K, [F.col("latest_date").desc()])
    return latest.where(F.col("tied_rows") >= 2).select(K, "latest_date", "tied_rows", "distinct_flags", "mixed_ids")


OPTOUT_TIES_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_OPT_OUT_CTES},
per_day AS (
  SELECT ipp_canonique, date_recueil_opposition AS latest_date, count(*) AS tied_rows,
         count(DISTINCT coalesce(opposition_recherche::VARCHAR, 'null'))::INTEGER AS distinct_flags,
         count(DISTINCT ipp) > 1 AS mixed_ids,
         row_number() OVER (PARTITION BY ipp_canonique ORDER BY date_recueil_opposition DESC) AS rn
  FROM decisions WHERE date_recueil_opposition IS NOT NULL
  GROUP BY ipp_canonique, date_recueil_opposition
)
SELECT ipp_canonique, latest_date, tied_rows, distinct_flags, mixed_ids FROM per_day
WHERE rn = 1 AND tied_rows >= 2
"""


# ---------------------------------------------------------------- deaths and ages

def deceased_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Deceased canonical patients with birth and death dates and whole years at death."""
    s = _survivors(spark, folder)
    return (s.where(F.col(K).isNotNull() & F.col("date_deces_norm").isNotNull())
            .select(K, "date_naissance_norm", "date_deces_norm",
                    whole_years_between("date_naissance_norm", "date_deces_norm").alias("age_at_death")))


def _sql_whole_years(a: str, b: str) -> str:
    y = f"(year({b}) - year({a}))"
    bmd = f"(month({b}) * 100 + day({b}))"
    amd = f"(month({a}) * 100 + day({a}))"
    return (f"CAST(CASE WHEN {b} >= {a} THEN {y} - CASE WHEN {bmd} < {amd} THEN 1 ELSE 0 END "
            f"WHEN {b} < {a} THEN least({y} + CASE WHEN {bmd} > {amd} THEN 1 ELSE 0 END, -1) END AS INTEGER)")


DECEASED_PATIENTS_SQL = f"""
WITH {S.SURVIVOR_CTES}
SELECT ipp_canonique, date_naissance_norm, date_deces_norm,
       {_sql_whole_years('date_naissance_norm', 'date_deces_norm')} AS age_at_death
FROM survivors WHERE ipp_canonique IS NOT NULL AND date_deces_norm IS NOT NULL
"""

AGE_REFERENCE_DATE = dt.date(2027, 1, 1)


def age_band_counts(spark: SparkSession, folder: str, on: dt.date = AGE_REFERENCE_DATE) -> DataFrame:
    """Living canonical patients per ten-year age band on a reference date."""
    s = _survivors(spark, folder)
    ref = F.lit(on)
    living = s.where(F.col(K).isNotNull() & F.col("date_naissance_norm").isNotNull()
                     & (F.col("date_naissance_norm") <= ref) & F.col("date_deces_norm").isNull())
    age = whole_years_between(F.col("date_naissance_norm"), ref)
    return (living.groupBy((F.floor(age / 10) * 10).cast("int").alias("band_start"))
            .agg(F.count(F.lit(1)).alias("patients")))


AGE_BAND_COUNTS_SQL = f"""
WITH {S.SURVIVOR_CTES}
SELECT (floor({_sql_whole_years('date_naissance_norm', "DATE '2027-01-01'")} / 10) * 10)::INTEGER AS band_start,
       count(*) AS patients
FROM survivors
WHERE ipp_canonique IS NOT NULL AND date_naissance_norm IS NOT NULL
  AND date_naissance_norm <= DATE '2027-01-01' AND date_deces_norm IS NULL
GROUP BY 1
"""


# ---------------------------------------------------------------- addresses

AS_OF_DATE = dt.date(2020, 1, 1)


def address_as_of_date(spark: SparkSession, folder: str, on: dt.date = AS_OF_DATE) -> DataFrame:
    """The address valid on a given date for each canonical patient, from the history."""
    rows = _read(spark, folder, "address_history")
    start, end = parse_date("date_debut"), parse_date("date_fin")
    valid = rows.where(valid_on(start, end, is_blank("date_fin"), F.lit(on))).withColumns(
        {"adresse_json": address_json(), "valid_from": start})
    # The best valid row of each raw id first (own-id preference is equal within a raw id).
    per_id = best_per_key(valid, "ipp", [F.col("valid_from").desc(), F.col("adresse_json").desc()])
    resolved = resolve_ids(per_id, _id_map(spark, folder))
    order = [F.col("valid_from").desc(), F.col("ipp").eqNullSafe(F.col(K)).desc(),
             F.col("adresse_json").desc()]
    return best_per_key(resolved, K, order).select(K, "adresse_json", "valid_from")


ADDRESS_AS_OF_DATE_SQL = f"""
WITH id_map AS ({S.ID_MAP}),
v AS (
  SELECT r.*, {S.ADDRESS_JSON} AS adresse_json, {S.parse_date('date_debut')} AS valid_from,
         {S.parse_date('date_fin')} AS valid_to
  FROM ({S.resolved('address_history')}) r
)
SELECT ipp_canonique, adresse_json, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY ipp_canonique ORDER BY valid_from DESC,
         CASE WHEN ipp IS NOT DISTINCT FROM ipp_canonique THEN 0 ELSE 1 END, adresse_json DESC) AS rn
  FROM v
  WHERE valid_from IS NOT NULL AND valid_from <= DATE '2020-01-01'
    AND ({S.blank('date_fin')} OR (valid_to IS NOT NULL AND valid_to >= DATE '2020-01-01'))
) WHERE rn = 1
"""

_ADDRESS_COLS = ("ligne_adresse", "code_postal", "ville", "pays", "type_adresse", "date_debut", "date_fin")


def overlapping_address_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical patients whose address periods overlap in time."""
    rows = resolve_ids(_read(spark, folder, "address_history"), _id_map(spark, folder))
    periods = (rows.select(K, *_ADDRESS_COLS).distinct()
               .withColumns({"start": parse_date("date_debut"), "end": parse_date("date_fin"),
                             "open": is_blank("date_fin")})
               .where(F.col("start").isNotNull() & (F.col("open") | F.col("end").isNotNull())))
    # Read three times below (day histogram, inverted periods, their partners): materialise once.
    periods = cut_lineage(periods.select(K, "start", "end"))
    counts = count_overlapping_pairs(periods, K, "start", "end")
    return counts.where(F.col("overlapping_pairs") > 0).select(K, "periods", "overlapping_pairs")


OVERLAPPING_ADDRESS_PERIODS_SQL = f"""
WITH id_map AS ({S.ID_MAP}),
p AS (
  SELECT *, row_number() OVER () AS rid FROM (
    SELECT DISTINCT ipp_canonique, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin,
           {S.parse_date('date_debut')} AS s, {S.parse_date('date_fin')} AS e, {S.blank('date_fin')} AS is_open
    FROM ({S.resolved('address_history')}) r
  ) WHERE s IS NOT NULL AND (is_open OR e IS NOT NULL)
),
pairs AS (
  SELECT a.ipp_canonique, count(*) AS n FROM p a JOIN p b
    ON a.ipp_canonique IS NOT DISTINCT FROM b.ipp_canonique AND a.rid < b.rid
   AND a.s <= coalesce(b.e, DATE '9999-12-31') AND b.s <= coalesce(a.e, DATE '9999-12-31')
  GROUP BY a.ipp_canonique
),
n AS (SELECT ipp_canonique, count(*) AS periods FROM p GROUP BY ipp_canonique)
SELECT n.ipp_canonique, n.periods, pairs.n AS overlapping_pairs
FROM n JOIN pairs ON n.ipp_canonique IS NOT DISTINCT FROM pairs.ipp_canonique
"""


def multiple_open_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical patients with more than one distinct open address."""
    rows = C.open_addresses(_read(spark, folder, "address_history"), _id_map(spark, folder))
    agg = rows.groupBy(K).agg(F.count_distinct("adresse_json").alias("open_addresses"),
                              F.count(F.lit(1)).alias("open_rows"))
    return agg.where(F.col("open_addresses") >= 2)


MULTIPLE_OPEN_ADDRESSES_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_ADDRESS_CTES}
SELECT ipp_canonique, count(DISTINCT adresse_json) AS open_addresses, count(*) AS open_rows
FROM open_addr GROUP BY ipp_canonique HAVING count(DISTINCT adresse_json) >= 2
"""

TOP_CITIES = 20


def top_cities(spark: SparkSession, folder: str, top: int = TOP_CITIES) -> DataFrame:
    """The cities with most canonical patients currently living there (top-k report)."""
    rows = C.current_address_rows(_read(spark, folder, "address_history"), _id_map(spark, folder))
    city = F.upper(F.trim(F.col("ville")))
    counts = (rows.where(F.col(K).isNotNull() & city.isNotNull() & (city != "")).groupBy(city.alias("city"))
              .agg(F.count(F.lit(1)).alias("patients")))
    ranked = counts.orderBy(F.col("patients").desc(), F.col("city").asc()).limit(top)
    # The window sees at most `top` rows, so ranking them in one partition is free.
    w = Window.orderBy(F.col("patients").desc(), F.col("city").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "city", "patients")


TOP_CITIES_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_ADDRESS_CTES},
c AS (SELECT upper(trim(ville, ' ')) AS city, count(*) AS patients FROM current_addr
      WHERE ipp_canonique IS NOT NULL AND upper(trim(ville, ' ')) <> '' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY patients DESC, city ASC))::INTEGER AS rank, city, patients
FROM c ORDER BY patients DESC, city ASC LIMIT 20
"""


def decision_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each canonical patient's research decisions in sequence, to show when a blank answer erased an objection."""
    return C.decision_history(_read(spark, folder, "research_optouts"), _id_map(spark, folder))


DECISION_HISTORY_AUDIT_SQL = f"""
WITH id_map AS ({S.ID_MAP}), {S.CURRENT_OPT_OUT_CTES},
kept AS (
  SELECT * FROM decisions QUALIFY row_number() OVER (PARTITION BY ipp_canonique, date_recueil_opposition ORDER BY
    CASE WHEN ipp IS NOT DISTINCT FROM ipp_canonique THEN 0 ELSE 1 END, ipp ASC NULLS FIRST,
    opposition_recherche DESC NULLS LAST, opposition_recherche_raw DESC NULLS LAST) = 1
)
SELECT ipp_canonique, date_recueil_opposition AS current_from, lead(date_recueil_opposition) OVER w AS current_until,
       opposition_recherche, opposition_recherche_raw,
       opposition_recherche IS NULL AND coalesce(lag(opposition_recherche) OVER w, false) AS erases_objection
FROM kept WINDOW w AS (PARTITION BY ipp_canonique ORDER BY date_recueil_opposition ASC NULLS FIRST)
"""
