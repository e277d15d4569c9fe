"""Reference SQL fragments (DuckDB dialect) for the cleaning rules.

They restate the rules of :mod:`unirecord.functions` independently, so the jobs can be
checked against a second engine. DuckDB's ``trim`` also strips no-break spaces and its
``try_strptime`` accepts one-digit fields, so the fragments pin both down explicitly.
"""

from __future__ import annotations

from unirecord.functions.codes import GENDER_CODES, OPT_OUT_TOKENS
from unirecord.functions.dates import DATE_LAYOUTS
from unirecord.functions.text import ANSWER_ACCENTS, STATUS_ACCENTS

_STRPTIME = {"yyyy": "%Y", "MM": "%m", "dd": "%d"}


def _strptime_format(layout: str) -> str:
    out = layout
    for k, v in _STRPTIME.items():
        out = out.replace(k, v)
    return out


def _in_list(tokens) -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)


def trim(x: str) -> str:
    return f"trim({x}, ' ')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR upper(trim({x}, ' ')) IN ('', 'NULL'))"


def blank_to_null(x: str) -> str:
    return f"CASE WHEN NOT {blank(x)} THEN trim({x}, ' ') END"


def parse_date(x: str) -> str:
    parts = [
        f"CASE WHEN regexp_full_match({x}, '{shape.strip('^$')}') "
        f"THEN try_strptime({x}, '{_strptime_format(layout)}')::DATE END"
        for layout, shape in DATE_LAYOUTS
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def date_layout(x: str) -> str:
    whens = " ".join(
        f"WHEN regexp_full_match({x}, '{shape.strip('^$')}') "
        f"AND try_strptime({x}, '{_strptime_format(layout)}') IS NOT NULL THEN '{layout}'"
        for layout, shape in DATE_LAYOUTS
    )
    return (f"CASE WHEN {x} IS NULL THEN 'null' WHEN upper(trim({x}, ' ')) IN ('', 'NULL') "
            f"THEN 'blank' {whens} ELSE 'invalid' END")


def status(x: str) -> str:
    return f"translate(upper(trim({x}, ' ')), '{STATUS_ACCENTS[0]}', '{STATUS_ACCENTS[1]}')"


def gender(x: str) -> str:
    u = f"upper(trim({x}, ' '))"
    return (f"CASE WHEN {u} IN ({_in_list(GENDER_CODES['male'])}) THEN 'male' "
            f"WHEN {u} IN ({_in_list(GENDER_CODES['female'])}) THEN 'female' ELSE 'unknown' END")


def opt_out_flag(x: str) -> str:
    u = f"translate(upper(trim({x}, ' ')), '{ANSWER_ACCENTS[0]}', '{ANSWER_ACCENTS[1]}')"
    return (f"CASE WHEN {u} IN ({_in_list(OPT_OUT_TOKENS[True])}) THEN true "
            f"WHEN {u} IN ({_in_list(OPT_OUT_TOKENS[False])}) THEN false END")


def family_name(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def given_names(x: str) -> str:
    return f"trim(replace(replace(replace({x}, '[', ''), ']', ''), '\"', ''), ' ')"


def json_object(pairs) -> str:
    """Compact JSON object text with null-valued keys omitted; ``pairs`` is (key, sql text expr)."""
    items = ", ".join(f"CASE WHEN {v} IS NOT NULL THEN '\"{k}\":' || to_json({v}) END" for k, v in pairs)
    return f"('{{' || concat_ws(',', {items}) || '}}')"


def iso_date(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')"


ADDRESS_JSON = json_object([(c, c) for c in (
    "ligne_adresse", "code_postal", "ville", "pays", "type_adresse", "date_debut", "date_fin")])


def fhir_patient(id_col="ipp_canonique", family="nom_naissance_norm", given="prenoms_norm",
                 gender_col="gender_fhir", birth="date_naissance_norm", death="date_deces_norm") -> str:
    def opt(key, expr):
        return f"CASE WHEN {expr} IS NOT NULL THEN ',\"{key}\":' || to_json({expr}) ELSE '' END"
    return (
        "('{\"resourceType\":\"Patient\"' || " + opt("id", id_col)
        + " || ',\"identifier\":[{\"use\":\"official\"' || " + opt("value", id_col) + " || '}]'"
        + " || ',\"name\":[{\"use\":\"official\"' || " + opt("family", family)
        + f" || ',\"given\":[' || coalesce(to_json({given}), 'null') || ']}}]'"
        + " || " + opt("gender", gender_col)
        + " || " + opt("birthDate", iso_date(birth))
        + " || " + opt("deceasedDateTime", iso_date(death))
        + " || '}')"
    )


# One-hop identifier map, as a CTE body.
ID_MAP = f"""
SELECT ipp AS ipp_source,
       CASE WHEN {status('statut')} = 'DEPRECIE' AND ipp_principal IS NOT NULL
                 AND trim(ipp_principal, ' ') <> '' THEN ipp_principal ELSE ipp END AS ipp_canonique,
       {status('statut')} AS statut_nettoye
FROM ipp_lifecycle
"""


def resolved(table: str, cols: str = "t.*") -> str:
    """CTE body: ``table`` rows left-joined to the id map (needs an ``id_map`` CTE)."""
    return (f"SELECT {cols}, coalesce(m.ipp_canonique, t.ipp) AS ipp_canonique, m.statut_nettoye "
            f"FROM {table} t LEFT JOIN id_map m ON t.ipp = m.ipp_source")


STANDARDIZED_COLUMNS = (
    f"{family_name('nom_naissance')} AS nom_naissance_norm, "
    f"{given_names('prenoms')} AS prenoms_norm, "
    f"{parse_date('date_naissance')} AS date_naissance_norm, "
    f"{parse_date('date_deces')} AS date_deces_norm, "
    f"{gender('sexe')} AS gender_fhir"
)

SURVIVOR_ORDER = (
    "CASE WHEN statut_nettoye IS NOT DISTINCT FROM 'ACTIF' THEN 0 ELSE 1 END, "
    f"CASE WHEN {blank('date_fin_validite')} THEN 0 ELSE 1 END, ipp ASC NULLS FIRST, "
    "nom_naissance_norm DESC NULLS LAST, prenoms_norm DESC NULLS LAST, "
    "date_naissance_norm DESC NULLS LAST, date_deces_norm DESC NULLS LAST, gender_fhir DESC NULLS LAST"
)

# CTEs shared by every query built on the survivors: id_map, std (resolved + standardised),
# survivors (one row per canonical id).
SURVIVOR_CTES = f"""
id_map AS ({ID_MAP}),
std AS (
  SELECT r.*, {STANDARDIZED_COLUMNS}
  FROM ({resolved('patient_records')}) r
),
survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp_canonique ORDER BY {SURVIVOR_ORDER}) AS rn FROM std
  ) WHERE rn = 1
)
"""

CURRENT_ADDRESS_CTES = f"""
open_addr AS (
  SELECT r.*, {ADDRESS_JSON} AS adresse_json
  FROM ({resolved('address_history')}) r
  WHERE {blank('date_fin')}
),
current_addr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp_canonique ORDER BY
      {parse_date('date_debut')} DESC NULLS LAST,
      CASE WHEN ipp IS NOT DISTINCT FROM ipp_canonique THEN 0 ELSE 1 END,
      adresse_json DESC NULLS LAST) AS rn
    FROM open_addr
  ) WHERE rn = 1
)
"""

CURRENT_OPT_OUT_CTES = f"""
decisions AS (
  SELECT r.*, {opt_out_flag('opposition')} AS opposition_recherche,
         {trim('opposition')} AS opposition_recherche_raw,
         {parse_date('date_recueil')} AS date_recueil_opposition
  FROM ({resolved('research_optouts')}) r
),
current_opt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ipp_canonique ORDER BY
      date_recueil_opposition DESC NULLS LAST,
      CASE WHEN ipp IS NOT DISTINCT FROM ipp_canonique THEN 0 ELSE 1 END,
      ipp ASC NULLS FIRST, opposition_recherche DESC NULLS LAST,
      opposition_recherche_raw DESC NULLS LAST) AS rn
    FROM decisions
  ) WHERE rn = 1
)
"""

MASTER_CTES = f"""{SURVIVOR_CTES},
{CURRENT_ADDRESS_CTES},
{CURRENT_OPT_OUT_CTES},
master AS (
  SELECT s.ipp_canonique, s.nom_naissance_norm, s.prenoms_norm, s.date_naissance_norm, s.gender_fhir,
         a.adresse_json, o.opposition_recherche, o.opposition_recherche_raw, o.date_recueil_opposition,
         {fhir_patient('s.ipp_canonique', 's.nom_naissance_norm', 's.prenoms_norm', 's.gender_fhir',
                       's.date_naissance_norm', 's.date_deces_norm')} AS patient_fhir_json
  FROM survivors s
  LEFT JOIN current_addr a ON s.ipp_canonique = a.ipp_canonique
  LEFT JOIN current_opt o ON s.ipp_canonique = o.ipp_canonique
)
"""
