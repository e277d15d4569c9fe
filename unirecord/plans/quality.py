"""Data quality jobs: column profiles, layouts, vocabularies, duplicates, conflicts, orphans,
garbled text, landing delays and the validation quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.functions.codes import (
    GENDER_CODES,
    STATUS_ACTIVE,
    STATUS_RETIRED,
    normalize_status,
    opt_out_flag,
    recode_gender,
)
from unirecord.functions.dates import date_layout, parse_date
from unirecord.functions.text import is_blank
from unirecord.operators import consolidation as C
from unirecord.operators.identity import canonical_id_map, resolve_ids
from unirecord.operators.profiling import duplicate_measures, repair_columns, repair_double_encoding, value_counts
from unirecord.operators.standardize import standardize_patients
from unirecord.plans import sqlparts as S
from unirecord.sources.extracts import EXTRACTS, LANDED_AT, read_extract
from unirecord.sources.sinks import publish, target_folder

K = "ipp_canonique"

# Raw date columns of each extract.
DATE_COLUMNS = {
    "patient_records": ("date_naissance", "date_deces", "date_fin_validite"),
    "ipp_lifecycle": ("date_modification",),
    "address_history": ("date_debut", "date_fin"),
    "research_optouts": ("date_recueil",),
}
# Coded columns and the table holding them.
CODE_COLUMNS = {"sexe": "patient_records", "statut": "ipp_lifecycle", "opposition": "research_optouts"}
_ALL_GENDER_CODES = tuple(t for tokens in GENDER_CODES.values() for t in tokens)


def _read(spark, folder, name):
    return read_extract(spark, folder, name)


def _id_map(spark, folder):
    return canonical_id_map(_read(spark, folder, "ipp_lifecycle"))


def _business_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != LANDED_AT]


def _invalid(column: str, value) -> F.Column:
    """Non-blank values breaking the column's rule; null for columns without a rule."""
    v = F.col("value")
    nonblank = ~is_blank(v)
    if column in {c for cols in DATE_COLUMNS.values() for c in cols}:
        return nonblank & parse_date(v).isNull()
    if column == "statut":
        return nonblank & ~normalize_status(v).isin(STATUS_ACTIVE, STATUS_RETIRED)
    if column == "sexe":
        return nonblank & ~F.upper(F.trim(v)).isin(*_ALL_GENDER_CODES)
    if column == "opposition":
        return nonblank & opt_out_flag(v).isNull()
    return F.lit(None).cast("boolean")


def _column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of one extract: rows, nulls, blanks, invalid values and distinct values."""
    columns = _business_columns(df)
    counts = value_counts(df, columns, table)
    ruled = [c for c in columns if c in _RULED]
    invalid = F.lit(None).cast("boolean")
    if ruled:
        invalid = None
        for column in ruled:
            cond = F.col("column_name") == column
            rule = _invalid(column, F.col("value"))
            invalid = F.when(cond, rule) if invalid is None else invalid.when(cond, rule)
    v = F.col("value")
    flagged = counts.withColumns({"is_null": v.isNull(), "is_blank": v.isNotNull() & is_blank(v),
                                  "is_invalid": invalid})
    has_rule = F.col("column_name").isin(*ruled) if ruled else F.lit(False)
    return flagged.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(0)).alias("blank_count"),
        F.when(F.first(has_rule), F.sum(F.when(F.col("is_invalid"), F.col("n")).otherwise(0)))
        .alias("invalid_count"),
        F.count(v).alias("distinct_values"),
    )


_RULED = {c for cols in DATE_COLUMNS.values() for c in cols} | set(CODE_COLUMNS)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, nulls, blanks, invalid values and distinct values.

    Every declared column has its row, with zeros where the extract is empty.
    """
    parts = [_column_profile(_read(spark, folder, name), name) for name in EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    declared = spark.createDataFrame(
        [(name, c, c in _RULED) for name, extract in EXTRACTS.items() for c in extract.columns],
        "table_name string, column_name string, has_rule boolean")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("total_rows", "null_count", "blank_count", "invalid_count", "distinct_values")}
    counts["invalid_count"] = F.when(F.col("has_rule"), counts["invalid_count"])
    return declared.join(out, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[value.alias(c) for c, value in counts.items()])


def _dq_sql() -> str:
    selects = []
    for name, extract in EXTRACTS.items():
        for c in extract.columns:
            if c in {x for cols in DATE_COLUMNS.values() for x in cols}:
                inv = f"count(*) FILTER (WHERE NOT {S.blank(c)} AND {S.parse_date(c)} IS NULL)"
            elif c == "statut":
                inv = f"count(*) FILTER (WHERE NOT {S.blank(c)} AND {S.status(c)} NOT IN ('ACTIF', 'DEPRECIE'))"
            elif c == "sexe":
                codes = ", ".join(f"'{t}'" for t in _ALL_GENDER_CODES)
                inv = f"count(*) FILTER (WHERE NOT {S.blank(c)} AND upper(trim({c}, ' ')) NOT IN ({codes}))"
            elif c == "opposition":
                inv = f"count(*) FILTER (WHERE NOT {S.blank(c)} AND {S.opt_out_flag(c)} IS NULL)"
            else:
                inv = "NULL::BIGINT"
            selects.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND {S.blank(c)}) AS blank_count, "
                f"{inv} AS invalid_count, count(DISTINCT {c}) AS distinct_values FROM {name}")
    return "\nUNION ALL\n".join(selects)


DATA_QUALITY_REPORT_SQL = _dq_sql()


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and date column: how many values use each layout (or null, blank, invalid)."""
    parts = []
    for name, cols in DATE_COLUMNS.items():
        parts.append(value_counts(_read(spark, folder, name), cols, name))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (counts.withColumn("layout", date_layout(F.col("value")))
            .groupBy("table_name", "column_name", "layout").agg(F.sum("n").alias("rows")))


DATE_FORMAT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, {S.date_layout(c)} AS layout, count(*) AS rows "
    f"FROM {name} GROUP BY 3"
    for name, cols in DATE_COLUMNS.items() for c in cols)


def code_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw coded value with its frequency and normalised meaning."""
    parts = []
    for column, table in CODE_COLUMNS.items():
        counts = value_counts(_read(spark, folder, table), [column], table)
        v = F.col("value")
        if column == "sexe":
            meaning = recode_gender(v)
        elif column == "statut":
            meaning = normalize_status(v)
        else:
            meaning = opt_out_flag(v).cast("string")
        parts.append(counts.select("column_name", F.col("value").alias("raw_value"), F.col("n").alias("rows"),
                                   meaning.alias("meaning")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CODE_VALUE_PROFILE_SQL = f"""
SELECT 'sexe' AS column_name, sexe AS raw_value, count(*) AS rows, {S.gender('sexe')} AS meaning
FROM patient_records GROUP BY sexe
UNION ALL
SELECT 'statut', statut, count(*), {S.status('statut')} FROM ipp_lifecycle GROUP BY statut
UNION ALL
SELECT 'opposition', opposition, count(*), ({S.opt_out_flag('opposition')})::VARCHAR
FROM research_optouts GROUP BY opposition
"""


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: total rows, distinct rows, repeated groups and extra copies."""
    parts = [duplicate_measures(_read(spark, folder, name), name) for name in EXTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n >= 2) AS repeated_groups, (sum(n) - count(*))::BIGINT AS extra_copies "
    f"FROM (SELECT count(*) AS n FROM {name} GROUP BY ALL_COLUMNS_{name})"
    for name in EXTRACTS)
for _name, _e in EXTRACTS.items():
    EXACT_DUPLICATE_ROWS_SQL = EXACT_DUPLICATE_ROWS_SQL.replace(
        f"ALL_COLUMNS_{_name}", ", ".join(list(_e.columns) + [LANDED_AT]))


_RAW_RECORD = ("ipp", "nom_naissance", "nom_usuel", "prenoms", "date_naissance", "sexe", "date_deces",
               "date_fin_validite")
_MATCH_KEY = ("ipp", "nom_naissance_norm", "given_key", "date_naissance_norm", "gender_fhir")


def near_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records under the same id that differ in raw text but agree once normalised."""
    std = standardize_patients(_read(spark, folder, "patient_records")).withColumn(
        "given_key", F.replace(F.col("prenoms_norm"), F.lit(" "), F.lit("")))
    variants = (std.where(F.col("ipp").isNotNull())
                .groupBy(*_MATCH_KEY, *[c for c in _RAW_RECORD if c != "ipp"])
                .agg(F.count(F.lit(1)).alias("n")))
    out = variants.groupBy(*_MATCH_KEY).agg(F.count(F.lit(1)).cast("int").alias("variants"),
                                            F.sum("n").alias("records"))
    return out.where(F.col("variants") >= 2)


NEAR_DUPLICATE_RECORDS_SQL = f"""
WITH s AS (SELECT *, {S.STANDARDIZED_COLUMNS} FROM patient_records WHERE ipp IS NOT NULL),
k AS (SELECT *, replace(prenoms_norm, ' ', '') AS given_key FROM s),
v AS (SELECT ipp, nom_naissance_norm, given_key, date_naissance_norm, gender_fhir, count(*) AS n
      FROM k GROUP BY ipp, nom_naissance_norm, given_key, date_naissance_norm, gender_fhir,
               nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite)
SELECT ipp, nom_naissance_norm, given_key, date_naissance_norm, gender_fhir, count(*)::INTEGER AS variants,
       sum(n)::BIGINT AS records
FROM v GROUP BY ipp, nom_naissance_norm, given_key, date_naissance_norm, gender_fhir HAVING count(*) >= 2
"""


def conflicting_patient_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical patients whose records disagree on birth date, gender or birth surname."""
    rows = C.standardized_resolved(_read(spark, folder, "patient_records"), _id_map(spark, folder))
    rows = rows.where(F.col(K).isNotNull())
    fam = F.col("nom_naissance_norm")
    agg = rows.groupBy(K).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("date_naissance_norm").cast("int").alias("birth_dates"),
        F.count_distinct(F.when(F.col("gender_fhir") != "unknown", F.col("gender_fhir"))).cast("int").alias("genders"),
        F.count_distinct(F.when(fam != "", fam)).cast("int").alias("family_names"),
    )
    return agg.where((F.col("birth_dates") >= 2) | (F.col("genders") >= 2) | (F.col("family_names") >= 2))


CONFLICTING_PATIENT_ATTRIBUTES_SQL = f"""
WITH {S.SURVIVOR_CTES}
SELECT ipp_canonique, count(*) AS records, count(DISTINCT date_naissance_norm)::INTEGER AS birth_dates,
       count(DISTINCT gender_fhir) FILTER (WHERE gender_fhir <> 'unknown')::INTEGER AS genders,
       count(DISTINCT nom_naissance_norm) FILTER (WHERE nom_naissance_norm <> '')::INTEGER AS family_names
FROM std WHERE ipp_canonique IS NOT NULL GROUP BY ipp_canonique
HAVING count(DISTINCT date_naissance_norm) >= 2
    OR count(DISTINCT gender_fhir) FILTER (WHERE gender_fhir <> 'unknown') >= 2
    OR count(DISTINCT nom_naissance_norm) FILTER (WHERE nom_naissance_norm <> '') >= 2
"""


def probable_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of canonical patients with the same surname, birth date and gender.

    Pairs are formed only inside blocks of equal (surname, birth date, gender), by an
    equi-join on that block key; every matching pair is the result itself.
    """
    records = _read(spark, folder, "patient_records")
    s = C.survivors_of(records, _id_map(spark, folder))
    block = ("nom_naissance_norm", "date_naissance_norm", "gender_fhir")
    s = s.where(F.col(K).isNotNull() & F.col("nom_naissance_norm").isNotNull() & (F.col("nom_naissance_norm") != "")
                & F.col("date_naissance_norm").isNotNull() & (F.col("gender_fhir") != "unknown")).select(K, *block)
    a = s.select(F.col(K).alias("id_a"), *block)
    b = s.select(F.col(K).alias("id_b"), *block)
    return a.join(b, list(block)).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", *block)


PROBABLE_DUPLICATE_PATIENTS_SQL = f"""
WITH {S.SURVIVOR_CTES},
s AS (SELECT * FROM survivors WHERE ipp_canonique IS NOT NULL AND nom_naissance_norm IS NOT NULL
      AND nom_naissance_norm <> '' AND date_naissance_norm IS NOT NULL AND gender_fhir <> 'unknown')
SELECT a.ipp_canonique AS id_a, b.ipp_canonique AS id_b, a.nom_naissance_norm, a.date_naissance_norm, a.gender_fhir
FROM s a JOIN s b ON a.nom_naissance_norm = b.nom_naissance_norm AND a.date_naissance_norm = b.date_naissance_norm
 AND a.gender_fhir = b.gender_fhir AND a.ipp_canonique < b.ipp_canonique
"""

# Free-text columns checked for double-encoded text.
GARBLE_COLUMNS = {
    "patient_records": ("nom_naissance", "prenoms"),
    "address_history": ("ligne_adresse", "ville"),
    "research_optouts": ("opposition",),
}


def garbled_text_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Text double-encoded through Windows-1252, with the proposed repair next to the raw value.

    The affected rows themselves are published for audit, repaired, with each raw value kept
    in ``<column>_raw`` and the repaired columns listed per row. Returns one row per column and
    distinct raw value that has a repair, with its number of rows.
    """
    for table, cols in GARBLE_COLUMNS.items():
        audit = repair_columns(_read(spark, folder, table), cols)
        publish(audit.where(F.size("repaired_columns") > 0), _target(spark, f"repaired_{table}", out))
    parts = []
    for table, cols in GARBLE_COLUMNS.items():
        counts = value_counts(_read(spark, folder, table), cols, table).where(F.col("value").isNotNull())
        repaired = counts.withColumn("repaired_value", repair_double_encoding(F.col("value")))
        parts.append(repaired.where(F.col("repaired_value").isNotNull() & (F.col("repaired_value") != F.col("value")))
                     .select("table_name", "column_name", F.col("value").alias("raw_value"), "repaired_value",
                             F.col("n").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_optouts(spark: SparkSession, folder: str) -> DataFrame:
    """Research decisions whose canonical id reaches no patient of the master."""
    id_map = _id_map(spark, folder)
    rows = resolve_ids(_read(spark, folder, "research_optouts"), id_map)
    per_id = rows.groupBy(K).agg(F.count(F.lit(1)).alias("decisions"),
                                 F.count_if(opt_out_flag("opposition")).alias("objections"))
    return per_id.join(C.surviving_ids(_read(spark, folder, "patient_records"), id_map), K, "left_anti")


ORPHAN_OPTOUTS_SQL = f"""
WITH {S.SURVIVOR_CTES},
r AS ({S.resolved('research_optouts')})
SELECT ipp_canonique, count(*) AS decisions, count(*) FILTER (WHERE {S.opt_out_flag('opposition')}) AS objections
FROM r WHERE ipp_canonique IS NULL OR ipp_canonique NOT IN (SELECT ipp_canonique FROM survivors WHERE ipp_canonique IS NOT NULL)
GROUP BY ipp_canonique
"""


def orphan_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows whose canonical id has no patient in the master."""
    id_map = _id_map(spark, folder)
    rows = resolve_ids(_read(spark, folder, "address_history"), id_map)
    per_id = rows.groupBy(K).agg(F.count(F.lit(1)).alias("addresses"),
                                 F.count_if(is_blank("date_fin")).alias("open_addresses"))
    return per_id.join(C.surviving_ids(_read(spark, folder, "patient_records"), id_map), K, "left_anti")


ORPHAN_ADDRESSES_SQL = f"""
WITH {S.SURVIVOR_CTES},
r AS ({S.resolved('address_history')})
SELECT ipp_canonique, count(*) AS addresses, count(*) FILTER (WHERE {S.blank('date_fin')}) AS open_addresses
FROM r WHERE ipp_canonique IS NULL OR ipp_canonique NOT IN (SELECT ipp_canonique FROM survivors WHERE ipp_canonique IS NOT NULL)
GROUP BY ipp_canonique
"""


def _utc_day(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late lifecycle changes and research decisions land after their business date."""
    parts = []
    for table, col in (("ipp_lifecycle", "date_modification"), ("research_optouts", "date_recueil")):
        df = _read(spark, folder, table)
        landed = _utc_day(F.col(LANDED_AT))
        d = df.select(F.lit(table).alias("table_name"), F.year(landed).alias("landing_year"),
                      F.datediff(landed, parse_date(col)).alias("delay")).where(F.col("delay").isNotNull())
        parts.append(d)
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("table_name", "landing_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay") > 30).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"))


LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, year(timezone('UTC', loaded_at))::INTEGER AS landing_year, count(*) AS rows,
       count(*) FILTER (WHERE d > 30) AS late_rows, max(d)::INTEGER AS max_delay_days
FROM (SELECT loaded_at, (CAST(timezone('UTC', loaded_at) AS DATE) - {S.parse_date(c)}) AS d FROM {t})
WHERE d IS NOT NULL GROUP BY 1, 2"""
    for t, c in (("ipp_lifecycle", "date_modification"), ("research_optouts", "date_recueil")))


# ---------------------------------------------------------------- validation quarantine

def _rule_flags(name: str) -> dict[str, F.Column]:
    flags = {"missing_id": is_blank("ipp")}
    dates = [c for c in ("date_naissance", "date_deces", "date_modification", "date_debut", "date_recueil")
             if c in EXTRACTS[name].columns]
    if dates:
        bad = None
        for c in dates:
            cond = ~is_blank(c) & parse_date(c).isNull()
            bad = cond if bad is None else (bad | cond)
        flags["bad_date"] = bad
    codes = {"statut": ~normalize_status("statut").isin(STATUS_ACTIVE, STATUS_RETIRED),
             "sexe": ~F.upper(F.trim(F.col("sexe"))).isin(*_ALL_GENDER_CODES),
             "opposition": opt_out_flag("opposition").isNull()}
    unknown = None
    for c, rule in codes.items():
        if c in EXTRACTS[name].columns:
            cond = ~is_blank(c) & rule
            unknown = cond if unknown is None else (unknown | cond)
    if unknown is not None:
        flags["unknown_code"] = unknown
    return flags


def validate_extract(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split an extract into (quarantine, clean). Quarantine rows carry the table, the broken
    rule and the raw values as JSON; a row breaking several rules appears once per rule.
    Clean rows pass on unchanged."""
    flags = _rule_flags(name)
    rules = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags.items()]),
                     lambda x: x.isNotNull())
    tagged = df.withColumn("__rules", rules)
    quarantine = tagged.where(F.size("__rules") > 0).select(
        F.lit(name).alias("table_name"), F.explode("__rules").alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("raw_values"))
    clean = tagged.where(F.size("__rules") == 0).drop("__rules")
    return quarantine, clean


def _target(spark, name, out):
    return target_folder(spark, name, out and f"{out.rstrip('/')}/{name}")


def extract_validation_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set aside rows breaking basic rules, pass clean rows on, and count breaking rows.

    Writes ``clean_<table>`` and ``quarantine`` under ``out`` (default: the warehouse).
    """
    quarantined = None
    for name in EXTRACTS:
        quarantine, clean = validate_extract(_read(spark, folder, name), name)
        publish(clean, _target(spark, f"clean_{name}", out))
        quarantined = quarantine if quarantined is None else quarantined.unionByName(quarantine)
    written = publish(quarantined, _target(spark, "quarantine", out))
    return written.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))


def _quarantine_sql() -> str:
    parts = []
    for name, extract in EXTRACTS.items():
        cols = extract.columns
        parts.append(f"SELECT '{name}' AS table_name, 'missing_id' AS rule, count(*) AS rows FROM {name} "
                     f"WHERE {S.blank('ipp')} HAVING count(*) > 0")
        dates = [c for c in ("date_naissance", "date_deces", "date_modification", "date_debut", "date_recueil")
                 if c in cols]
        if dates:
            cond = " OR ".join(f"(NOT {S.blank(c)} AND {S.parse_date(c)} IS NULL)" for c in dates)
            parts.append(f"SELECT '{name}', 'bad_date', count(*) FROM {name} WHERE {cond} HAVING count(*) > 0")
        conds = []
        if "statut" in cols:
            conds.append(f"(NOT {S.blank('statut')} AND {S.status('statut')} NOT IN ('ACTIF', 'DEPRECIE'))")
        if "sexe" in cols:
            codes = ", ".join(f"'{t}'" for t in _ALL_GENDER_CODES)
            conds.append(f"(NOT {S.blank('sexe')} AND upper(trim(sexe, ' ')) NOT IN ({codes}))")
        if "opposition" in cols:
            conds.append(f"(NOT {S.blank('opposition')} AND {S.opt_out_flag('opposition')} IS NULL)")
        if conds:
            parts.append(f"SELECT '{name}', 'unknown_code', count(*) FROM {name} WHERE {' OR '.join(conds)} "
                         f"HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


EXTRACT_VALIDATION_QUARANTINE_SQL = _quarantine_sql()
