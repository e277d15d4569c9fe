"""Row selection: open periods, best row per key under a total order, and enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unirecord.functions.text import is_blank

_RANK = "__rank"


def open_period_filter(df: DataFrame, end_col: str = "date_fin") -> DataFrame:
    """Keep rows whose period end is blank: null, empty or ``NULL`` in any case once trimmed.

    Any other end, even a future or unparseable one, closes the period.
    """
    return df.where(is_blank(end_col))


def best_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (callers pass a total order).

    Null keys form one group. Written as ``row_number() == 1`` so that Spark plans a
    ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its best row
    per key before exchanging, which bounds the data a hot key sends to a single task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def enrich_left(base: DataFrame, key: str, *sides: DataFrame) -> DataFrame:
    """Left-join each side (one row per key) to ``base`` on ``key``; null keys match nothing.

    Sides hold at most one row per key, so the row count of ``base`` is preserved. Side rows
    whose key has no base row vanish.
    """
    out = base
    for side in sides:
        out = out.join(side, on=key, how="left")
    return out
