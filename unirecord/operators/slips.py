"""Patients entered twice with a slip, and records of different people under one identifier.

Neither compares all pairs of a group: each detail is looked up by values that only its partners share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unirecord.operators.components import connected_components
from unirecord.operators.identity import CANONICAL_ID, resolve_ids
from unirecord.operators.persons import DETAILS, given_key, has_value, real_id
from unirecord.operators.standardize import standardize_patients
from unirecord.session import cut_lineage

NAME, GIVEN, BIRTH, GENDER = DETAILS


def compact(text: Column | str) -> Column:
    """A text of up to 32 characters itself, and a digest instead of a longer one, to compare texts in little room."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(text) <= 32, text).otherwise(F.sha2(text, 256))


def _without_one_letter(name: str) -> Column:
    """The text itself (``at`` 0), and the text without each of its characters, with its place and the character.

    The texts are compact: those of a name of thousands of characters would take its length squared.
    """
    text = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(
        i.alias("at"), F.substring(text, i, F.lit(1)).alias("letter"),
        compact(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))).alias("rest")))
    return F.concat(F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("letter"), compact(text).alias("rest"))), shorter)


def misspelt_names(profiles: DataFrame) -> DataFrame:
    """Pairs of distinct profiles whose surnames differ by one slip and whose other details are equal.

    A slip adds, removes or replaces one character, or swaps two adjacent ones. Two such surnames are equal
    once each loses one character at most, so they meet in an equi-join on what is left. The places of the lost
    characters tell whether it was one slip. Returns the profiles' ``DETAILS`` and the ``other`` surname, both
    surnames ``compact``.
    """
    rest = [GIVEN, BIRTH, GENDER]
    several = profiles.groupBy(*rest).agg(F.min(NAME).alias("low"), F.max(NAME).alias("high")).where("low != high")
    parts = profiles.join(several.select(*rest), rest, "left_semi").select(
        compact(NAME).alias("name"), *rest, F.inline(_without_one_letter(NAME))).withColumnRenamed("name", NAME)
    # Dealt out anew: tasks sized for the surnames would hold many times their rows.
    parts = parts.repartition(*rest, "rest")
    other = parts.select(*rest, "rest", F.col(NAME).alias("other"), F.col("at").alias("other_at"), F.col("letter").alias("other_letter"))
    one_slip = ((F.least("at", "other_at") == 0) | (F.col("at") == F.col("other_at"))
                | ((F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("letter") == F.col("other_letter"))))
    return parts.join(other, [*rest, "rest"]).where((F.col(NAME) < F.col("other")) & one_slip).select(*DETAILS, "other").distinct()


def swapped_births(profiles: DataFrame) -> DataFrame:
    """Pairs of distinct profiles that are equal once day and month of one birth date are exchanged.

    Returns the ``DETAILS`` of the profile with the earlier date, and the ``other`` date.
    """
    born = F.col(BIRTH)
    swapped = F.when(F.dayofmonth(born) <= 12, F.make_date(F.year(born), F.dayofmonth(born), F.month(born)))
    other = profiles.select(NAME, GIVEN, GENDER, born.alias("other"))
    return profiles.withColumn("other", swapped).where(born < F.col("other")).join(other, [NAME, GIVEN, GENDER, "other"]).select(
        *DETAILS, "other")


def misspelt_duplicates(survivors: DataFrame) -> DataFrame:
    """``id_a``, ``id_b``, ``slip``: pairs of patients who are one person but for a slip in one detail.

    ``slip`` is ``surname`` or ``birth_date``. Patients with a detail missing are left out. Equal patients
    are compared once, as one profile; only the pairs that are found are spread over the patients.
    """
    people = survivors.where(real_id(CANONICAL_ID)).withColumn("given_key", given_key())
    for name in DETAILS:
        people = people.where(has_value(name))
    people = cut_lineage(people.select(F.col(CANONICAL_ID).alias("id"), *DETAILS))
    misspelt = misspelt_names(people.select(*DETAILS).distinct())
    people = people.withColumn(NAME, compact(NAME))
    pairs = None
    for slip, changed, found in (("surname", NAME, misspelt), ("birth_date", BIRTH, swapped_births(people.select(*DETAILS).distinct()))):
        kept = [d for d in DETAILS if d != changed]
        other = people.select(F.col("id").alias("id_2"), *kept, F.col(changed).alias("other"))
        both = found.join(people, list(DETAILS)).join(other, [*kept, "other"]).select(
            F.least("id", "id_2").alias("id_a"), F.greatest("id", "id_2").alias("id_b"), F.lit(slip).alias("slip"))
        pairs = both if pairs is None else pairs.unionByName(both)
    return pairs


def divide_mixed_records(records: DataFrame, id_map: DataFrame) -> DataFrame:
    """The identities filed under each canonical id that holds several people, with the number of their person.

    An identity is a source id with surname, given names and birth date. Two identities of a canonical id are
    the same person if two of these three details agree, directly or through others. Each is linked to the
    first that shares a pair of details, never to all of them. Records without one of the details are left out.
    """
    compared = (NAME, GIVEN, BIRTH)
    rows = standardize_patients(resolve_ids(records.where(real_id("ipp")), id_map).where(real_id(CANONICAL_ID)))
    rows = rows.withColumn("given_key", given_key())
    for name in compared:
        rows = rows.where(has_value(name))
    details = F.struct(*compared)
    several = rows.groupBy(CANONICAL_ID).agg(F.min(details).alias("low"), F.max(details).alias("high")).where("low != high")
    rows = rows.join(several.select(CANONICAL_ID), CANONICAL_ID, "left_semi").select(CANONICAL_ID, "ipp", *compared).distinct()
    rows = cut_lineage(rows.withColumn("node", F.struct(CANONICAL_ID, *compared)))
    nodes = rows.select("node").distinct()
    links = None
    for left_out in compared:
        shared = [F.col(f"node.{c}") for c in (CANONICAL_ID, *compared) if c != left_out]
        # The first identity of each group, found by an aggregation that is combined before the shuffle.
        first = nodes.groupBy(F.struct(*shared).alias("shared")).agg(F.min("node").alias("b"))
        linked = nodes.select(F.struct(*shared).alias("shared"), F.col("node").alias("a")).join(first, "shared").where("a != b").select("a", "b")
        links = linked if links is None else links.unionByName(linked)
    joined = connected_components(links).withColumnRenamed("component", "person")
    people = cut_lineage(rows.join(joined, "node", "left").select(
        CANONICAL_ID, "ipp", *compared, F.coalesce("person", "node").alias("person")))
    firsts = people.groupBy(CANONICAL_ID, "person").agg(F.min(F.struct("ipp", *compared)).alias("first"))
    per_id = Window.partitionBy(CANONICAL_ID)
    numbered = firsts.select("person", F.row_number().over(per_id.orderBy("first")).alias("person_no"),
                             F.count(F.lit(1)).over(per_id).alias("people")).where("people > 1")
    return people.join(numbered, "person").select(CANONICAL_ID, "ipp", *compared, "person_no")
