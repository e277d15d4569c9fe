"""Real persons behind patient identifiers: found by recorded merges and by equal identity details.

Merges that nobody recorded show as records of different identifiers with the same surname, given
names, birth date and gender. Each such record is linked to the first identifier of its group, so a
group of a hundred thousand equal records gives as many links, never all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unirecord.functions.codes import GENDER_UNKNOWN, STATUS_ACTIVE, normalize_status
from unirecord.functions.text import descending_text_key, is_blank
from unirecord.operators import idgraph
from unirecord.operators.components import connected_components
from unirecord.operators.identity import CLEAN_STATUS
from unirecord.operators.standardize import STANDARD_NAMES, standardize_patients
from unirecord.session import cut_lineage

#: The identifier under which unidentified admissions are filed: many people, not one.
PLACEHOLDER_ID = "9999999999"
DETAILS = ("nom_naissance_norm", "given_key", "date_naissance_norm", "gender_fhir")


def given_key(c: Column | str = "prenoms_norm") -> Column:
    """Given names as compared between records: upper case, without spaces, commas and hyphens."""
    return F.upper(F.translate(F.col(c) if isinstance(c, str) else c, " ,-", ""))


def has_value(name: str) -> Column:
    """Whether a standardised column tells anything: blank texts and an unknown gender don't."""
    c = F.col(name)
    if name == "gender_fhir":
        return c.isNotNull() & (c != GENDER_UNKNOWN)
    return c.isNotNull() if name.startswith("date_") else ~is_blank(c)


def known_details(records: DataFrame) -> DataFrame:
    """``ipp`` and the compared details of every record that has them all, each combination once."""
    rows = standardize_patients(records.where(real_id("ipp"))).withColumn("given_key", given_key())
    for name in DETAILS:
        rows = rows.where(has_value(name))
    return rows.select("ipp", *DETAILS).distinct()


def real_id(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != PLACEHOLDER_ID)


def matching_links(records: DataFrame) -> DataFrame:
    """``src``, ``dst``: each identifier with the first one whose records have the same details."""
    details = known_details(records)
    first = details.groupBy(*DETAILS).agg(F.min("ipp").alias("dst"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return details.join(first.drop("ids"), list(DETAILS)).where("ipp != dst").select(F.col("ipp").alias("src"), "dst").distinct()


def merge_clusters(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Compare two clusterings of the same nodes, of which ``coarse`` only joins clusters of ``fine``.

    Both have ``node`` and ``cluster_id``. Returns one row per coarse cluster: ``cluster_id``, its ``nodes``
    and the number of ``fine`` clusters that it joins.
    """
    both = coarse.join(fine.select("node", F.col("cluster_id").alias("fine_id")), "node")
    parts = both.groupBy("cluster_id", "fine_id").agg(F.count(F.lit(1)).alias("nodes"))
    return parts.groupBy("cluster_id").agg(F.sum("nodes").alias("nodes"), F.count(F.lit(1)).alias("fine"))


def resolve_persons(records: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Assign every identifier to a person: ``ipp``, ``person_id``, ``ids``, ``has_unmerged``.

    ``person_id`` is the person's smallest identifier, ``ids`` their number. ``has_unmerged`` tells that the
    recorded merges alone would leave the person in several parts. Merges are followed first; equal details
    then link whole clusters of merged identifiers. The placeholder of unidentified admissions is no person.
    """
    merges = idgraph.merge_edges(lifecycle).where(real_id("src") & real_id("dst"))
    nodes = records.select("ipp").union(lifecycle.select("ipp")).where(real_id("ipp")).select(F.col("ipp").alias("node")).distinct()
    merged = cut_lineage(idgraph.connected_components(nodes, merges).select("node", "cluster_id"))
    links = matching_links(records)
    between = (links.join(merged.toDF("src", "a"), "src").join(merged.toDF("dst", "b"), "dst").where("a != b").select("a", "b"))
    joined = connected_components(between).select(F.col("node").alias("cluster_id"), F.col("component").alias("person_id"))
    persons = cut_lineage(merged.join(joined, "cluster_id", "left").select(
        "node", F.coalesce("person_id", "cluster_id").alias("cluster_id")))
    sizes = merge_clusters(persons, merged)
    return persons.join(sizes, "cluster_id").select(
        F.col("node").alias("ipp"), F.col("cluster_id").alias("person_id"), F.col("nodes").alias("ids"),
        (F.col("fine") > 1).alias("has_unmerged"))


def preference(status_col: str = CLEAN_STATUS) -> Column:
    """The survivors' preference order (see ``survivor_order``) as one value: the smallest comes first."""
    keys = [F.when(F.col(status_col).eqNullSafe(STATUS_ACTIVE), 0).otherwise(1).alias("retired"),
            F.when(is_blank("date_fin_validite"), 0).otherwise(1).alias("ended"), F.col("ipp")]
    for name in STANDARD_NAMES:  # larger values first, nulls last
        key = -F.unix_date(name) if name.startswith("date_") else descending_text_key(name)
        keys += [F.col(name).isNull().alias(f"no_{name}"), key.alias(f"key_{name}")]
    return F.struct(*keys)


def golden_records(records: DataFrame, lifecycle: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person of :func:`resolve_persons`, each field from the best record that has it.

    Records rank as survivors do; an identifier is active if any of its lifecycle rows says so. ``ipp`` is the
    first record's identifier, and ``filled_from`` lists the others that supplied a value. A field that no
    record has is null, and the gender unknown. All fields are picked in one aggregation of smallest ranks,
    which is combined before the shuffle, so a person with very many records shrinks to one row a task.
    """
    status = lifecycle.groupBy(F.col("ipp").alias("listed")).agg(
        F.max(F.when(normalize_status("statut") == STATUS_ACTIVE, STATUS_ACTIVE)).alias(CLEAN_STATUS))
    rows = standardize_patients(records.where(real_id("ipp"))).join(status, F.col("ipp") == F.col("listed"), "left")
    ranked = rows.join(persons.select("ipp", "person_id"), "ipp").withColumn("rank", preference())
    best = ranked.groupBy("person_id").agg(F.min("rank").alias("first"), *(
        F.min(F.when(has_value(name), F.struct("rank", F.col(name).alias("value")))).alias(name) for name in STANDARD_NAMES))
    sources = F.array_compact(F.array(*(F.col(name)["rank"]["ipp"] for name in STANDARD_NAMES)))
    values = {name: F.col(name)["value"] for name in STANDARD_NAMES}
    values["gender_fhir"] = F.coalesce(values["gender_fhir"], F.lit(GENDER_UNKNOWN))
    return best.select("person_id", F.col("first.ipp").alias("ipp"), *(c.alias(name) for name, c in values.items()),
                       F.array_sort(F.array_distinct(F.array_remove(sources, F.col("first.ipp")))).alias("filled_from"))
