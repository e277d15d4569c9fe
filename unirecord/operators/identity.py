"""Identifier resolution: map retired patient ids to the id they were merged into.

The default is the one-hop map: a retired id with a usable principal maps to that principal as
stored, every other id maps to itself. Whole-chain resolution lives in
:mod:`unirecord.operators.idgraph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unirecord.functions.codes import STATUS_RETIRED, normalize_status

SOURCE_ID = "ipp_source"
CANONICAL_ID = "ipp_canonique"
CLEAN_STATUS = "statut_nettoye"


def canonical_id_map(lifecycle: DataFrame, id_col: str = "ipp", status_col: str = "statut",
                     principal_col: str = "ipp_principal") -> DataFrame:
    """One row per lifecycle row: ``ipp_source``, ``ipp_canonique``, ``statut_nettoye``.

    A row whose cleaned status is ``DEPRECIE`` and whose principal is not null and not empty
    after trimming maps to the principal *exactly as stored* (padding kept; the text ``NULL``
    counts as an id). Everything else maps to itself. Only one hop is followed: in a chain
    C -> B -> A, C maps to B; two ids retired into each other swap. Repeated lifecycle rows
    are kept, so they multiply matching records downstream, as the source data says.
    """
    status = normalize_status(status_col)
    principal = F.col(principal_col)
    usable = (status == STATUS_RETIRED) & principal.isNotNull() & (F.trim(principal) != "")
    return lifecycle.select(
        F.col(id_col).alias(SOURCE_ID),
        F.when(usable, principal).otherwise(F.col(id_col)).alias(CANONICAL_ID),
        status.alias(CLEAN_STATUS),
    )


def resolve_ids(df: DataFrame, id_map: DataFrame, id_col: str = "ipp") -> DataFrame:
    """Attach ``ipp_canonique`` and ``statut_nettoye`` to every row of ``df``.

    Left equi-join on the exact id (no trimming, case-sensitive). A row matching k map rows
    appears k times; a row with no match, or a null id, appears once with its own id as
    canonical (null for null) and a null status.

    The join is left to Catalyst and adaptive execution: the map is broadcast only when its
    measured size is under the broadcast threshold, and a hot id on the large side is split
    by the skew-join handling instead of landing in one task.
    """
    for c in (CANONICAL_ID, CLEAN_STATUS, SOURCE_ID):
        if c in df.columns:
            raise ValueError(f"resolve_ids: input already has a column named {c}")
    # Map columns get private names and are referenced by name, so resolving a table against
    # a map built from the same files is not an ambiguous self-join.
    m = id_map.select(F.col(SOURCE_ID).alias("__map_source"), F.col(CANONICAL_ID).alias("__map_canonical"),
                      F.col(CLEAN_STATUS).alias("__map_status"))
    joined = df.join(m, F.col(id_col) == F.col("__map_source"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("__map_canonical"), F.col(id_col)).alias(CANONICAL_ID),
        F.col("__map_status").alias(CLEAN_STATUS),
    )
