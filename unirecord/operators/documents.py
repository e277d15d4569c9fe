"""JSON documents: packed address rows and the simplified FHIR R4 ``Patient`` resource."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirecord.functions.json import has_empty_text, has_null_element, pack_json, to_compact_json

# Address payload keys, in the order they appear in the packed JSON.
ADDRESS_FIELDS = ("ligne_adresse", "code_postal", "ville", "pays", "type_adresse", "date_debut",
                  "date_fin")


def address_json(fields: Sequence[str] = ADDRESS_FIELDS) -> Column:
    """The raw address text packed as one JSON object; null values drop their key, ``{}`` at worst."""
    return pack_json(*fields)


def _iso_date(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def fhir_patient(id_col: str = "ipp_canonique", family_col: str = "nom_naissance_norm",
                 given_col: str = "prenoms_norm", gender_col: str = "gender_fhir",
                 birth_col: str = "date_naissance_norm", death_col: str = "date_deces_norm") -> Column:
    """Simplified FHIR R4 Patient document as compact JSON text.

    Keys in order: resourceType, id, identifier, name, gender, birthDate, deceasedDateTime.
    ``given`` always holds one element, the flattened given names, so missing names give
    ``"given":[null]``; keys whose value is null are omitted. Not a validated FHIR resource.
    """
    doc = F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col(id_col).alias("id"),
        F.array(F.struct(F.lit("official").alias("use"), F.col(id_col).alias("value"))).alias("identifier"),
        F.array(F.struct(
            F.lit("official").alias("use"),
            F.col(family_col).alias("family"),
            F.array(F.col(given_col)).alias("given"),
        )).alias("name"),
        F.col(gender_col).alias("gender"),
        _iso_date(birth_col).alias("birthDate"),
        _iso_date(death_col).alias("deceasedDateTime"),
    )
    return to_compact_json(doc)


def replaced_patient(id_col: str = "ipp", replaced_by_col: str = "replaced_by") -> Column:
    """FHIR R4 Patient document of a merged identifier: inactive, with a link to the patient that replaces it."""
    return to_compact_json(F.struct(
        F.lit("Patient").alias("resourceType"),
        F.col(id_col).alias("id"),
        F.lit(False).alias("active"),
        F.array(F.struct(
            F.struct(F.concat(F.lit("Patient/"), F.col(replaced_by_col)).alias("reference")).alias("other"),
            F.lit("replaced-by").alias("type"),
        )).alias("link"),
    ))


def _coded(system: str, code: str) -> Column:
    return F.struct(F.array(F.struct(F.lit(system).alias("system"), F.lit(code).alias("code"))).alias("coding"))


def research_consent(id_col: str = "ipp_canonique", type_col: str = "provision_type", date_col: str = "decision_date") -> Column:
    """FHIR R4 Consent document of a research decision, ``permit`` or ``deny``.

    Its id is a digest of the patient's id, so it is the same in every run and valid for any patient id.
    The policy rule says that patients take part unless they object, which is how decisions are asked for.
    """
    terms = "http://terminology.hl7.org/CodeSystem/"
    return to_compact_json(F.struct(
        F.lit("Consent").alias("resourceType"),
        F.sha2(F.col(id_col), 256).alias("id"),
        F.lit("active").alias("status"),
        _coded(terms + "consentscope", "research").alias("scope"),
        F.array(_coded(terms + "consentcategorycodes", "research")).alias("category"),
        F.struct(F.concat(F.lit("Patient/"), F.col(id_col)).alias("reference")).alias("patient"),
        _iso_date(date_col).alias("dateTime"),
        _coded(terms + "v3-ActCode", "OPTOUT").alias("policyRule"),
        F.struct(F.col(type_col).alias("type")).alias("provision"),
    ))


def patient_document_problems(document: Column) -> Column:
    """Why a FHIR server would reject a Patient document: an array of problems, empty for a valid document.

    ``missing_id``; ``invalid_id``, which is not 1 to 64 letters, digits, hyphens and full stops;
    ``null_element`` in an array; ``empty_string`` as a value at any depth.
    """
    given_id = F.get_json_object(document, "$.id")
    checks = {
        "missing_id": given_id.isNull(),
        "invalid_id": ~given_id.rlike(r"\A[A-Za-z0-9.-]{1,64}\z"),
        "null_element": has_null_element(document),
        "empty_string": has_empty_text(document),
    }
    return F.array_compact(F.array(*(F.when(failed, F.lit(problem)) for problem, failed in checks.items())))
