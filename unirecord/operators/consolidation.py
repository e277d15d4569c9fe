"""The consolidation steps of the patient master, as DataFrame operators.

``patient_master`` composes them: id map -> resolve -> standardise -> survivorship, plus the
current address and the current research decision, attached with left joins, then the FHIR
document. All picks use explicit total orders, so reruns and repartitioning give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unirecord.functions.codes import STATUS_ACTIVE, opt_out_flag, opt_out_token
from unirecord.functions.dates import parse_date
from unirecord.functions.text import is_blank
from unirecord.operators.documents import address_json, fhir_patient
from unirecord.operators.identity import CANONICAL_ID, CLEAN_STATUS, canonical_id_map, resolve_ids
from unirecord.operators.selection import best_per_key, enrich_left, open_period_filter
from unirecord.operators.standardize import standardize_patients

MASTER_COLUMNS = (
    "ipp_canonique", "nom_naissance_norm", "prenoms_norm", "date_naissance_norm", "gender_fhir",
    "adresse_json", "opposition_recherche", "opposition_recherche_raw", "date_recueil_opposition",
    "patient_fhir_json",
)
SURVIVOR_COLUMNS = ("ipp_canonique", "ipp", "nom_naissance_norm", "prenoms_norm",
                    "date_naissance_norm", "date_deces_norm", "gender_fhir")
OPT_OUT_COLUMNS = ("ipp_canonique", "opposition_recherche", "opposition_recherche_raw",
                   "date_recueil_opposition")


def _own_id_first(id_col: str = "ipp") -> Column:
    """Sort key: rows filed under the canonical id itself before rows filed under an alias."""
    return F.col(id_col).eqNullSafe(F.col(CANONICAL_ID)).desc()


def survivor_order(status_col: str = CLEAN_STATUS) -> list[Column]:
    """Preference order of identity records within one canonical patient.

    Active status first (a null status ranks with retired), then records with no end of
    validity (any non-blank end demotes, even a future or unparseable one), then the smallest
    source id. The remaining keys only break exact ties reproducibly.
    """
    return [
        F.when(F.col(status_col).eqNullSafe(STATUS_ACTIVE), 0).otherwise(1).asc(),
        F.when(is_blank("date_fin_validite"), 0).otherwise(1).asc(),
        F.col("ipp").asc(),
        F.col("nom_naissance_norm").desc_nulls_last(),
        F.col("prenoms_norm").desc_nulls_last(),
        F.col("date_naissance_norm").desc_nulls_last(),
        F.col("date_deces_norm").desc_nulls_last(),
        F.col("gender_fhir").desc_nulls_last(),
    ]


def standardized_resolved(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """Identity records with canonical id, cleaned status and standardised columns."""
    return standardize_patients(resolve_ids(records, id_map))


def best_record_per_id(records: DataFrame) -> DataFrame:
    """The preferred standardised record of each raw id, before any id resolution.

    All records of one raw id share its lifecycle rows, hence its status and canonical ids, so
    the survivor of a canonical patient is always the preferred record of one of its raw ids.
    Picking per raw id first shuffles each record once, by raw id; the join to the id map then
    reuses that partitioning and only one row per id moves on to the canonical-id shuffle.
    """
    std = standardize_patients(records)
    # The survivor order without its first three keys (status, end of validity, id): status
    # and id are equal within a raw id, so only the end of validity is restated, first.
    order = [F.when(is_blank("date_fin_validite"), 0).otherwise(1).asc()] + survivor_order()[3:]
    return best_per_key(std, "ipp", order)


def survivorship(resolved: DataFrame, status_col: str = CLEAN_STATUS) -> DataFrame:
    """One standardised record per canonical id (null ids form one group), returned whole.

    Nothing is filled in from losing records: the survivor is one real row.
    """
    return best_per_key(resolved, CANONICAL_ID, survivor_order(status_col))


def open_addresses(addresses: DataFrame, id_map: DataFrame) -> DataFrame:
    """Open address periods with canonical id and packed JSON; aliases' addresses are eligible."""
    resolved = resolve_ids(open_period_filter(addresses), id_map)
    return resolved.withColumn("adresse_json", address_json())


def address_order() -> list[Column]:
    """Latest parsed start first, own-id rows first, the JSON text descending, then the smallest raw id."""
    return [
        parse_date("date_debut").desc_nulls_last(),
        _own_id_first(),
        F.col("adresse_json").desc_nulls_last(),
        F.col("ipp").asc_nulls_last(),
    ]


def current_address_rows(addresses: DataFrame, id_map: DataFrame) -> DataFrame:
    """The kept open address row per canonical id (null id included).

    Open rows are first reduced to the preferred one per raw id (own-id preference is the same
    for every row of a raw id), then resolved and picked per canonical id.
    """
    rows = open_period_filter(addresses).withColumn("adresse_json", address_json())
    per_id = best_per_key(rows, "ipp", [parse_date("date_debut").desc_nulls_last(),
                                        F.col("adresse_json").desc_nulls_last()])
    return best_per_key(resolve_ids(per_id, id_map), CANONICAL_ID, address_order())


def current_address(addresses: DataFrame, id_map: DataFrame) -> DataFrame:
    """``ipp_canonique``, ``adresse_json``: one current address per canonical id."""
    return current_address_rows(addresses, id_map).select(CANONICAL_ID, "adresse_json")


def recoded_opt_outs(optouts: DataFrame) -> DataFrame:
    """Add the objection flag, the trimmed raw token and the parsed collection date."""
    return optouts.withColumns({
        "opposition_recherche": opt_out_flag("opposition"),
        "opposition_recherche_raw": opt_out_token("opposition"),
        "date_recueil_opposition": parse_date("date_recueil"),
    })


def opt_out_order() -> list[Column]:
    """Latest date first (nulls last), own-id rows first, smallest id, then objection first.

    The answer itself is not looked at before the tie-breaks: a later blank or unknown answer
    replaces an earlier objection with a null flag. A null flag is never consent.
    """
    return [
        F.col("date_recueil_opposition").desc_nulls_last(),
        _own_id_first(),
        F.col("ipp").asc(),
        F.col("opposition_recherche").desc_nulls_last(),
        F.col("opposition_recherche_raw").desc_nulls_last(),
    ]


def current_opt_out(optouts: DataFrame, id_map: DataFrame) -> DataFrame:
    """The latest research decision per canonical id, orphan ids included.

    Decisions are first reduced to the preferred one per raw id (date, then flag and token),
    then resolved and picked per canonical id with the full order.
    """
    recoded = recoded_opt_outs(optouts)
    per_id = best_per_key(recoded, "ipp", [F.col("date_recueil_opposition").desc_nulls_last(),
                                           F.col("opposition_recherche").desc_nulls_last(),
                                           F.col("opposition_recherche_raw").desc_nulls_last()])
    return best_per_key(resolve_ids(per_id, id_map), CANONICAL_ID, opt_out_order()).select(*OPT_OUT_COLUMNS)


def decision_history(optouts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Each patient's decisions in sequence, with the dates between which each was current.

    One row per canonical id and collection date, null ones included: of several decisions of a date, the
    one that :func:`current_opt_out` prefers. Undated decisions come first. ``erases_objection`` marks a blank
    or unknown answer right after an objection. The last row of a patient is the current decision.
    """
    date = "date_recueil_opposition"
    per_id = best_per_key(recoded_opt_outs(optouts), ["ipp", date], [
        F.col("opposition_recherche").desc_nulls_last(), F.col("opposition_recherche_raw").desc_nulls_last()])
    kept = best_per_key(resolve_ids(per_id, id_map), [CANONICAL_ID, date], opt_out_order())
    by_date = Window.partitionBy(CANONICAL_ID).orderBy(F.col(date).asc_nulls_first())  # a row for each date at most
    return kept.select(
        CANONICAL_ID, F.col(date).alias("current_from"), F.lead(date).over(by_date).alias("current_until"),
        "opposition_recherche", "opposition_recherche_raw",
        (F.col("opposition_recherche").isNull()
         & F.coalesce(F.lag("opposition_recherche").over(by_date), F.lit(False))).alias("erases_objection"))


def assemble_master(survivors: DataFrame, addresses: DataFrame, decisions: DataFrame) -> DataFrame:
    """Attach address and decision to each survivor and build the FHIR document."""
    enriched = enrich_left(survivors, CANONICAL_ID, addresses, decisions)
    return enriched.withColumn("patient_fhir_json", fhir_patient()).select(*MASTER_COLUMNS)


def survivors_of(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """One survivor per canonical id, picking per raw id first (see :func:`best_record_per_id`)."""
    return survivorship(resolve_ids(best_record_per_id(records), id_map))


def surviving_ids(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """The canonical ids that have a survivor, null aside, from the records' ids alone."""
    ids = resolve_ids(records.select("ipp").distinct(), id_map).select(CANONICAL_ID)
    return ids.where(F.col(CANONICAL_ID).isNotNull()).distinct()


def patient_master(records: DataFrame, lifecycle: DataFrame, addresses: DataFrame,
                   optouts: DataFrame) -> DataFrame:
    """One row per canonical patient with current address, latest decision and FHIR document."""
    id_map = canonical_id_map(lifecycle)
    survivors = survivors_of(records, id_map)
    return assemble_master(survivors, current_address(addresses, id_map),
                           current_opt_out(optouts, id_map))
