"""Release rows on people in which nobody stands out and nobody can be traced back."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def suppress_rare(df: DataFrame, columns: Sequence[str], optional: str, smallest: int = 5) -> DataFrame:
    """Make every combination of ``columns`` occur at least ``smallest`` times.

    ``optional``, one of the columns, becomes null in rows whose combination is rarer. Rows whose
    combination is still too rare are then left out. Nulls count as equal. Both steps are decided on the
    table of distinct combinations and their counts, so rows are counted once, with partial counts before
    the shuffle, and joined once. ``df`` must give the same rows each time it is read: checkpoint it first.
    """
    others = [c for c in columns if c != optional]
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    shown = counts.withColumn("shown", F.when(F.col("rows") >= smallest, F.col(optional)))
    after = Window.partitionBy(*others, "shown")
    kept = shown.withColumn("total", F.sum("rows").over(after)).where(F.col("total") >= smallest)
    kept = kept.select(*(F.col(c).alias(f"__{c}") for c in columns), F.col("shown").alias("__shown"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return df.join(kept, same).select(*(F.col("__shown").alias(c) if c == optional else F.col(c) for c in df.columns))


def pseudonym(identifier: Column | str, secret: bytes) -> Column:
    """The HMAC-SHA-256 of an identifier in hexadecimal digits: unique, and not to be had without the secret.

    Built-in hash functions would take the secret as a literal, which query plans, event logs and the web
    page show. Here it is part of the function's code, which they don't.
    """
    if len(secret) < 16:
        raise ValueError("the secret for pseudonyms must have 16 bytes at least")

    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return F.pandas_udf(keyed, "string")(identifier)
