"""Join rows with per-group results when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large from this share of all rows, so there are at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows, ``size``.

    Large groups, a thousand at most whatever the input, are broadcast, so their rows stay where
    they are. All other rows meet their group in a shuffle by key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > max(1.0, total * LARGE_SHARE)
    few = F.broadcast(groups.where(large))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(groups.where(~large), key))
