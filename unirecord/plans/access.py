"""Answers to patients who ask for their own data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.operators.idgraph import merge_edges, resolve_chains
from unirecord.operators.persons import PLACEHOLDER_ID, real_id
from unirecord.plans.identity import MULTI_HOP_ID_RESOLUTION_SQL
from unirecord.session import cut_lineage
from unirecord.sources.extracts import EXTRACTS, read_extract
from unirecord.sources.sinks import publish, target_folder

K = "ipp_canonique"
#: The list that holds each extract's rows, and the columns that say nothing about the patient.
LISTS = {"patient_records": "records", "ipp_lifecycle": "lifecycle", "address_history": "addresses", "research_optouts": "decisions"}
TECHNICAL = ("_c8",)


def _told(name: str) -> list[str]:
    return [c for c in EXTRACTS[name].columns if c not in TECHNICAL]


def gather_files(extracts: dict[str, DataFrame], final: DataFrame) -> DataFrame:
    """One row per patient with the distinct raw rows of every extract, under each identifier's ``final_ipp``.

    All extracts are grouped in one pass. Repeated rows are dropped before the shuffle, and the placeholder
    of unidentified admissions is left out, so a group holds what is known about one patient, no more.
    """
    rows = None
    for name in LISTS:
        table = extracts[name].where(real_id("ipp"))
        entry = F.struct(*(F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in _told(name)))
        # The same columns for every extract: its own list has the row, the others null.
        columns = [(entry if other == name else F.lit(None).cast(
            f"struct<{','.join(f'{c}:string' for c in _told(other))}>")).alias(column) for other, column in LISTS.items()]
        part = table.select("ipp", *columns)
        rows = part if rows is None else rows.unionByName(part)
    filed = rows.join(final.select("ipp", "final_ipp"), "ipp", "left").withColumn(K, F.coalesce("final_ipp", "ipp")).where(real_id(K))
    return filed.groupBy(K).agg(F.array_sort(F.collect_set("ipp")).alias("identifiers"),
                                *(F.sort_array(F.collect_set(column)).alias(column) for column in LISTS.values()))


def patient_access_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish one file per patient with everything the extracts hold on them, values unchanged."""
    extracts = {name: read_extract(spark, folder, name) for name in LISTS}
    lifecycle = extracts["ipp_lifecycle"]
    final = cut_lineage(resolve_chains(merge_edges(lifecycle), lifecycle.select("ipp").distinct()))
    return publish(gather_files(extracts, final), target_folder(spark, "patient_access_file", out), unique_key=K)


def _entries(name: str) -> str:
    columns = ", ".join(f"t.{c}" for c in _told(name))
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _told(name))
    fields = ", ".join(f"{c} := {c}" for c in _told(name))
    return f"""(SELECT k, list(struct_pack({fields}) ORDER BY {order}) AS l
  FROM (SELECT DISTINCT coalesce(r.final_ipp, t.ipp) AS k, {columns} FROM {name} t LEFT JOIN r ON t.ipp = r.ipp
        WHERE t.ipp <> '{PLACEHOLDER_ID}') GROUP BY k)"""


PATIENT_ACCESS_FILE_SQL = f"""
WITH r AS ({MULTI_HOP_ID_RESOLUTION_SQL}),
seen AS ({" UNION ".join(f"SELECT ipp FROM {name}" for name in LISTS)}),
ids AS (SELECT coalesce(r.final_ipp, s.ipp) AS k, list_sort(list(s.ipp)) AS identifiers
        FROM seen s LEFT JOIN r ON s.ipp = r.ipp WHERE s.ipp <> '{PLACEHOLDER_ID}' GROUP BY ALL)
SELECT ids.k, identifiers, {", ".join(f"coalesce({column}.l, [])" for column in LISTS.values())}
FROM ids {" ".join(f"LEFT JOIN {_entries(name)} {column} ON {column}.k = ids.k" for name, column in LISTS.items())}
WHERE ids.k <> '{PLACEHOLDER_ID}'
"""
