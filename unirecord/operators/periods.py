"""Validity periods: overlap counting and as-of lookups without pairing rows.

Overlaps are counted per key from day histograms rather than by pairing periods, so a key
holding a large share of the rows never produces a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_overlapping_pairs(periods: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """Per key: ``periods`` (row count) and ``overlapping_pairs`` (unordered pairs that overlap).

    Two periods overlap when each starts on or before the other's end; a null end is open.
    Starts must be non-null. Ordered pairs that overlap number N(N-1) - 2X + B, where X counts
    ordered pairs (i, j), i != j, with end_j < start_i, and B counts ordered pairs where both
    end_j < start_i and end_i < start_j, which needs an inverted period (end before start).
    X comes from per-day histograms of starts and ends with a running sum per key; B joins
    only the inverted periods to the periods of their key.
    """
    p = periods.select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"))

    # One pass for N, inverted periods and X: every period contributes a start event and, when
    # closed, an end event; one row per key and day remains, so a hot key shrinks to its
    # number of distinct days before the running sum.
    inverted = F.coalesce((F.col("e") < F.col("s")).cast("int"), F.lit(0))
    events = p.select("k", F.explode(F.array(
        F.struct(F.unix_date("s").alias("d"), F.lit(1).alias("ns"), F.lit(0).alias("ne"), inverted.alias("ni")),
        F.struct(F.unix_date("e").alias("d"), F.lit(0).alias("ns"), F.lit(1).alias("ne"), F.lit(0).alias("ni")),
    )).alias("ev")).where(F.col("ev.d").isNotNull()).select("k", "ev.*")
    days = events.groupBy("k", "d").agg(F.sum("ns").alias("ns"), F.sum("ne").alias("ne"), F.sum("ni").alias("ni"))
    before = Window.partitionBy("k").orderBy("d").rangeBetween(Window.unboundedPreceding, -1)
    per_key = (days.withColumn("eb", F.coalesce(F.sum("ne").over(before), F.lit(0))).groupBy("k")
               .agg(F.sum("ns").alias("n"), F.sum("ni").alias("inverted"),
                    F.sum(F.col("ns") * F.col("eb")).alias("x_all")))

    # B: only inverted periods are paired, with the periods of their key that fit inside them.
    ident = p.withColumn("rid", F.monotonically_increasing_id())
    inv = ident.where(F.col("e") < F.col("s")).alias("i")
    other = ident.alias("j")
    cond = (F.col("i.k").eqNullSafe(F.col("j.k")) & (F.col("i.rid") != F.col("j.rid"))
            & F.col("j.e").isNotNull() & (F.col("j.e") < F.col("i.s")) & (F.col("i.e") < F.col("j.s")))
    pairs_with_inverted = inv.join(other, cond).select(
        F.col("i.k").alias("kb"),
        F.when(F.col("j.e") < F.col("j.s"), 1).otherwise(2).alias("w"))
    b = pairs_with_inverted.groupBy("kb").agg(F.sum("w").alias("b"))

    out = (per_key.join(b, per_key["k"].eqNullSafe(b["kb"]), "left").fillna(0, ["b"])
           .withColumn("x", F.col("x_all") - F.col("inverted"))
           .withColumn("overlapping_pairs",
                       F.shiftright((F.col("n") * (F.col("n") - 1) - 2 * F.col("x") + F.col("b")).cast("long"), 1)))
    return out.select(F.col("k").alias(key), F.col("n").cast("long").alias("periods"), "overlapping_pairs")


def valid_on(start: Column, end: Column, end_blank: Column, day: Column) -> Column:
    """True when the period covers ``day``: it started on or before it and has not ended before it.

    A blank end is open; a non-blank end that did not parse makes the period invalid.
    """
    return start.isNotNull() & (start <= day) & (end_blank | (end.isNotNull() & (end >= day)))
