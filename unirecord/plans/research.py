"""Jobs that prepare data for research."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unirecord.operators import consolidation as C
from unirecord.operators.deidentify import pseudonym, suppress_rare
from unirecord.operators.identity import canonical_id_map
from unirecord.plans import sqlparts as S
from unirecord.plans.analytics import DECISION_HISTORY_AUDIT_SQL, research_eligible_patients
from unirecord.session import cut_lineage
from unirecord.sources.extracts import read_extract
from unirecord.sources.sinks import publish, target_folder

K = "ipp_canonique"
#: Environment variable with the secret that keys the pseudonyms.
SECRET_VARIABLE = "RESEARCH_PSEUDONYM_SECRET"
#: The fewest patients who share each released combination of details.
SMALLEST_GROUP = 5


def research_details(spark: SparkSession, folder: str) -> DataFrame:
    """Patients who allow research use, with birth decade, gender and postcode area."""
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    patients = C.survivors_of(read_extract(spark, folder, "patient_records"), id_map)
    addresses = C.current_address_rows(read_extract(spark, folder, "address_history"), id_map)
    postcode = F.trim("code_postal")
    areas = addresses.select(K, F.when(postcode.rlike(r"\A[0-9]{5}\z"), F.substring(postcode, 1, 2)).alias("postcode_area"))
    year = F.year("date_naissance_norm")
    return (patients.join(research_eligible_patients(spark, folder).select(K), K, "left_semi").join(areas, K, "left")
            .select(K, (year - year % 10).alias("birth_decade"), "gender_fhir", "postcode_area"))


def research_dataset_deidentified(spark: SparkSession, folder: str, out: str | None = None,
                                  secret: bytes | None = None) -> DataFrame:
    """Publish a dataset of the patients who allow research use, in which at least five share all details.

    A patient keeps the same pseudonym in every release made with the same ``secret``, by default the
    value of the environment variable ``RESEARCH_PSEUDONYM_SECRET``. Without either, each release gets a
    new random secret that is kept nowhere, so that its rows can't be linked to those of other releases.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    released = suppress_rare(cut_lineage(research_details(spark, folder)), ("birth_decade", "gender_fhir", "postcode_area"),
                             "postcode_area", SMALLEST_GROUP)
    rows = released.select(pseudonym(K, secret).alias("pseudonym"), "birth_decade", "gender_fhir", "postcode_area")
    return publish(rows, target_folder(spark, "research_dataset_deidentified", out), unique_key="pseudonym")


#: The released details without the pseudonyms, which SQL can't state.
RESEARCH_DETAILS_SQL = f"""
WITH {S.MASTER_CTES},
details AS (
  SELECT (year(m.date_naissance_norm) // 10 * 10)::INTEGER AS birth_decade, m.gender_fhir,
         CASE WHEN regexp_full_match(trim(a.code_postal, ' '), '[0-9]{{5}}') THEN left(trim(a.code_postal, ' '), 2) END AS area
  FROM master m LEFT JOIN current_addr a ON m.ipp_canonique = a.ipp_canonique
  WHERE m.ipp_canonique IS NOT NULL AND m.opposition_recherche = false
),
shown AS (
  SELECT birth_decade, gender_fhir,
         CASE WHEN count(*) OVER (PARTITION BY birth_decade, gender_fhir, area) >= {SMALLEST_GROUP} THEN area END AS postcode_area
  FROM details
)
SELECT * FROM shown
QUALIFY count(*) OVER (PARTITION BY birth_decade, gender_fhir, postcode_area) >= {SMALLEST_GROUP}
"""


def population_by_month(decisions: DataFrame) -> DataFrame:
    """Patients who object, allow research or are unclear at each month's end, from their decision histories.

    Each decision takes its patient from one count to another in its month; an undated one counts from the
    start. The changes are summed by month first, so the running totals see one row a month.
    """
    answers = {"objecting": F.lit(True), "allowing": F.lit(False), "unclear": F.lit(None).cast("boolean")}
    flag, per_patient = F.col("opposition_recherche"), Window.partitionBy(K).orderBy(F.col("current_from").asc_nulls_first())
    changes = decisions.select(
        F.last_day("current_from").alias("month_end"), flag.alias("now"), F.lag(flag).over(per_patient).alias("before"),
        (F.row_number().over(per_patient) > 1).alias("changed"))
    sums = changes.groupBy("month_end").agg(*(
        (F.count_if(F.col("now").eqNullSafe(answer)) - F.count_if(F.col("changed") & F.col("before").eqNullSafe(answer))).alias(name)
        for name, answer in answers.items()))
    sums = cut_lineage(sums)
    span = sums.agg(F.trunc(F.min("month_end"), "month").alias("first"), F.trunc(F.max("month_end"), "month").alias("last"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")).select(
        F.last_day("month").alias("month_end"))
    so_far = Window.orderBy(F.col("month_end").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(sums, "month_end", "full").select(
        "month_end", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in answers))
    return totals.where(F.col("month_end").isNotNull())


def research_population_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The population open to research over time: patients by their decision in force at each month's end."""
    id_map = canonical_id_map(read_extract(spark, folder, "ipp_lifecycle"))
    patients = C.surviving_ids(read_extract(spark, folder, "patient_records"), id_map)
    history = C.decision_history(read_extract(spark, folder, "research_optouts"), id_map)
    return population_by_month(history.join(patients, K, "left_semi"))


RESEARCH_POPULATION_BY_MONTH_SQL = f"""
WITH {S.SURVIVOR_CTES}, history AS ({DECISION_HISTORY_AUDIT_SQL}),
h AS (SELECT * FROM history WHERE ipp_canonique IN (SELECT ipp_canonique FROM survivors WHERE ipp_canonique IS NOT NULL)),
months AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(current_from)), max(current_from), INTERVAL 1 MONTH))::DATE) AS month_end FROM h),
in_force AS (
  SELECT m.month_end, h.ipp_canonique, h.opposition_recherche AS o
  FROM months m JOIN h ON h.current_from IS NULL OR h.current_from <= m.month_end
  QUALIFY row_number() OVER (PARTITION BY m.month_end, h.ipp_canonique ORDER BY h.current_from DESC NULLS LAST) = 1
)
SELECT month_end, count(*) FILTER (WHERE o), count(*) FILTER (WHERE NOT o), count(*) FILTER (WHERE o IS NULL)
FROM in_force GROUP BY month_end
"""
