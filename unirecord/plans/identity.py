"""Identifier jobs: whole-chain resolution, cycles, conflicts, clusters and crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unirecord.functions.codes import STATUS_ACTIVE, STATUS_RETIRED, normalize_status
from unirecord.operators import consolidation as C
from unirecord.operators import idgraph as G
from unirecord.operators.identity import canonical_id_map, resolve_ids
from unirecord.plans import sqlparts as S
from unirecord.sources.extracts import EXTRACTS, read_extract

K = "ipp_canonique"


def _read(spark, folder, name):
    return read_extract(spark, folder, name)


# ---------------------------------------------------------------- merge chains

def multi_hop_id_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every lifecycle id resolved through its whole merge chain, with cycles and conflicts."""
    lifecycle = _read(spark, folder, "ipp_lifecycle")
    ids = lifecycle.select("ipp").distinct()
    return G.resolve_chains(G.merge_edges(lifecycle), ids)


MERGE_EDGES_SQL = f"""
e AS (SELECT DISTINCT ipp AS src, trim(ipp_principal, ' ') AS dst FROM ipp_lifecycle
      WHERE {S.status('statut')} = 'DEPRECIE' AND NOT {S.blank('ipp_principal')} AND ipp IS NOT NULL)
"""

MULTI_HOP_ID_RESOLUTION_SQL = f"""
WITH RECURSIVE {MERGE_EDGES_SQL},
nx AS (SELECT src, min(dst) AS dst, count(DISTINCT dst) AS targets FROM e GROUP BY src),
ids AS (SELECT DISTINCT ipp FROM ipp_lifecycle),
walk AS (
  SELECT ipp AS start, ipp AS cur, 0 AS hops, [ipp] AS path, false AS revisit FROM ids
  UNION ALL
  SELECT w.start, n.dst, w.hops + 1, list_append(w.path, n.dst), list_contains(w.path, n.dst)
  FROM walk w JOIN nx n ON w.cur = n.src WHERE NOT w.revisit
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1)
SELECT l.start AS ipp,
       CASE WHEN l.revisit THEN list_min(list_slice(l.path, list_position(l.path, l.cur), len(l.path)))
            ELSE l.cur END AS final_ipp,
       l.hops::INTEGER AS hops, l.revisit AS in_cycle, coalesce(n.targets, 0) >= 2 AS conflict
FROM last l LEFT JOIN nx n ON l.start = n.src
"""


def id_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Ids lying on a cycle of merges (any target counted), with their cycle's id and size."""
    return G.strongly_connected(G.merge_edges(_read(spark, folder, "ipp_lifecycle")))


ID_CYCLES_SQL = f"""
WITH RECURSIVE {MERGE_EDGES_SQL},
reach(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM reach r JOIN e ON r.b = e.src),
on_cycle AS (SELECT DISTINCT a AS v FROM reach WHERE a = b),
scc AS (
  SELECT c.v, least(c.v, coalesce(min(r1.b), c.v)) AS cycle_id, count(r1.b) AS others
  FROM on_cycle c LEFT JOIN reach r1 ON r1.a = c.v AND r1.b <> c.v
       AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = r1.b AND r2.b = c.v)
  GROUP BY c.v
)
SELECT v AS ipp, cycle_id, (others + 1)::INTEGER AS cycle_size FROM scc
"""


def lifecycle_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle ids with more than one distinct status or one-hop merge target."""
    m = canonical_id_map(_read(spark, folder, "ipp_lifecycle"))
    agg = m.groupBy(F.col("ipp_source").alias("ipp")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(K).cast("int").alias("targets"),
        F.count_distinct("statut_nettoye").cast("int").alias("statuses"),
        F.array_sort(F.collect_set(K)).alias("target_list"),
    )
    return agg.where((F.col("targets") >= 2) | (F.col("statuses") >= 2))


LIFECYCLE_CONFLICTS_SQL = f"""
WITH m AS ({S.ID_MAP})
SELECT ipp_source AS ipp, count(*) AS rows, count(DISTINCT ipp_canonique)::INTEGER AS targets,
       count(DISTINCT statut_nettoye)::INTEGER AS statuses, list_sort(list_distinct(list(ipp_canonique))) AS target_list
FROM m GROUP BY ipp_source
HAVING count(DISTINCT ipp_canonique) >= 2 OR count(DISTINCT statut_nettoye) >= 2
"""


def live_ids_missing_from_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Patient ids used by identity records that the lifecycle does not know."""
    records = _read(spark, folder, "patient_records").where(F.col("ipp").isNotNull())
    per_id = records.groupBy("ipp").agg(F.count(F.lit(1)).alias("records"))
    known = _read(spark, folder, "ipp_lifecycle").select("ipp")
    return per_id.join(known, "ipp", "left_anti")


LIVE_IDS_MISSING_FROM_LIFECYCLE_SQL = """
SELECT ipp, count(*) AS records FROM patient_records
WHERE ipp IS NOT NULL AND ipp NOT IN (SELECT ipp FROM ipp_lifecycle WHERE ipp IS NOT NULL)
GROUP BY ipp
"""


def retired_without_principal(spark: SparkSession, folder: str) -> DataFrame:
    """Retired ids naming no merge target, so they stay separate patients."""
    lifecycle = _read(spark, folder, "ipp_lifecycle")
    p = F.col("ipp_principal")
    rows = lifecycle.where((normalize_status("statut") == STATUS_RETIRED) & (p.isNull() | (F.trim(p) == "")))
    return rows.groupBy("ipp").agg(F.array_sort(F.collect_set("ipp_principal")).alias("principal_values"))


RETIRED_WITHOUT_PRINCIPAL_SQL = f"""
SELECT ipp, coalesce(list_sort(list_distinct(list(ipp_principal) FILTER (WHERE ipp_principal IS NOT NULL))), []) AS principal_values
FROM ipp_lifecycle
WHERE {S.status('statut')} = 'DEPRECIE' AND (ipp_principal IS NULL OR trim(ipp_principal, ' ') = '')
GROUP BY ipp
"""


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All ids linked by any merge, grouped into clusters (presumed single real persons)."""
    lifecycle = _read(spark, folder, "ipp_lifecycle")
    edges = G.merge_edges(lifecycle)
    nodes = (_read(spark, folder, "patient_records").select(F.col("ipp").alias("node"))
             .union(lifecycle.select(F.col("ipp").alias("node")))
             .union(edges.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    out = G.connected_components(nodes, edges)
    return out.select(F.col("node").alias("ipp"), "cluster_id", "cluster_size")


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {MERGE_EDGES_SQL},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
nodes AS (SELECT ipp AS v FROM patient_records WHERE ipp IS NOT NULL UNION SELECT ipp FROM ipp_lifecycle
          UNION SELECT dst FROM e),
reach(a, b) AS (SELECT v, v FROM nodes UNION SELECT r.a, u.b FROM reach r JOIN u ON r.b = u.a),
lab AS (SELECT a AS v, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT v AS ipp, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""


def patient_identifier_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every source id filed under each canonical patient (one-hop resolution)."""
    records = _read(spark, folder, "patient_records").select("ipp").distinct()
    resolved = resolve_ids(records, canonical_id_map(_read(spark, folder, "ipp_lifecycle")))
    pairs = resolved.where(F.col(K).isNotNull() & F.col("ipp").isNotNull()).select(K, "ipp").distinct()
    agg = pairs.groupBy(K).agg(
        F.array_sort(F.collect_list("ipp")).alias("source_ids"),
        F.count_if(F.col("ipp") != F.col(K)).cast("int").alias("retired_count"))
    return agg


PATIENT_IDENTIFIER_LIST_SQL = f"""
WITH id_map AS ({S.ID_MAP}),
p AS (SELECT DISTINCT ipp_canonique, ipp FROM ({S.resolved('patient_records', 't.ipp')}) r
      WHERE ipp_canonique IS NOT NULL AND ipp IS NOT NULL)
SELECT ipp_canonique, list_sort(list(ipp)) AS source_ids,
       (count(*) FILTER (WHERE ipp <> ipp_canonique))::INTEGER AS retired_count
FROM p GROUP BY ipp_canonique
"""


def source_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Every id seen in any extract mapped to the master patient(s) it belongs to."""
    seen = None
    for name in EXTRACTS:
        ids = _read(spark, folder, name).select("ipp", F.lit(name).alias("table_name"))
        seen = ids if seen is None else seen.union(ids)
    per_id = (seen.where(F.col("ipp").isNotNull()).distinct().groupBy("ipp")
              .agg(F.array_sort(F.collect_list("table_name")).alias("seen_in")))
    resolved = canonical_id_map(_read(spark, folder, "ipp_lifecycle"))
    id_map = resolved.select("ipp_source", K).distinct()
    mapped = per_id.join(id_map, per_id["ipp"] == id_map["ipp_source"], "left").select(
        "ipp", F.coalesce(K, "ipp").alias(K), "seen_in")
    in_master = C.surviving_ids(_read(spark, folder, "patient_records"), resolved).select(
        F.col(K).alias("mk"), F.lit(True).alias("in_master"))
    out = mapped.join(in_master, mapped[K] == in_master["mk"], "left")
    return out.select("ipp", K, F.coalesce("in_master", F.lit(False)).alias("in_master"), "seen_in")


SOURCE_ID_CROSSWALK_SQL = f"""
WITH {S.SURVIVOR_CTES},
seen AS (
  SELECT ipp, list_sort(list(DISTINCT t)) AS seen_in FROM (
    SELECT ipp, 'patient_records' AS t FROM patient_records UNION ALL
    SELECT ipp, 'ipp_lifecycle' FROM ipp_lifecycle UNION ALL
    SELECT ipp, 'address_history' FROM address_history UNION ALL
    SELECT ipp, 'research_optouts' FROM research_optouts) WHERE ipp IS NOT NULL GROUP BY ipp
),
mapped AS (
  SELECT DISTINCT s.ipp, coalesce(m.ipp_canonique, s.ipp) AS ipp_canonique, s.seen_in
  FROM seen s LEFT JOIN id_map m ON s.ipp = m.ipp_source
)
SELECT m.ipp, m.ipp_canonique,
       m.ipp_canonique IN (SELECT ipp_canonique FROM survivors WHERE ipp_canonique IS NOT NULL) AS in_master,
       m.seen_in
FROM mapped m
"""


# ---------------------------------------------------------------- master over whole chains

def multi_hop_master_frame(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The patient master with ids resolved through whole chains, and the resolution table.

    Each id of every table is replaced by its final id (unknown and null ids keep their own),
    so no row multiplies. A survivor's status is that of its own lifecycle rows: ACTIF when
    any of them is, otherwise any other cleaned value, otherwise null.
    """
    lifecycle = _read(spark, folder, "ipp_lifecycle")
    ids = lifecycle.select("ipp").distinct()
    resolution = G.resolve_chains(G.merge_edges(lifecycle), ids)
    status = lifecycle.groupBy(F.col("ipp").alias("sid")).agg(
        F.when(F.max(normalize_status("statut") == STATUS_ACTIVE), F.lit(STATUS_ACTIVE))
        .otherwise(F.max(normalize_status("statut"))).alias("statut_nettoye"))
    final = resolution.select(F.col("ipp").alias("ipp_source"), F.col("final_ipp").alias(K)).join(
        status, F.col("ipp_source") == F.col("sid"), "left").drop("sid")
    final = G.cut_lineage(final)

    records = _read(spark, folder, "patient_records")
    survivors = C.survivors_of(records, final)
    addresses = C.current_address(_read(spark, folder, "address_history"), final)
    decisions = C.current_opt_out(_read(spark, folder, "research_optouts"), final)
    return C.assemble_master(survivors, addresses, decisions), resolution


def patient_master_multi_hop(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the whole-chain master and a report of ids on cycles or with conflicts.

    ``out`` is the folder holding both (``master`` and ``id_resolution_issues``); by default
    they go under the session's warehouse.
    """
    from unirecord.plans.exports import typed_master
    from unirecord.sources.sinks import publish, target_folder

    def target(name):
        return target_folder(spark, name, out and f"{out.rstrip('/')}/{name}")

    master, resolution = multi_hop_master_frame(spark, folder)
    issues = resolution.where(F.col("in_cycle") | F.col("conflict"))
    publish(issues, target("id_resolution_issues"))
    return publish(typed_master(master), target("patient_master_multi_hop"), unique_key=K)


# The whole-chain master restated: the one-hop map of the master SQL is swapped for the final
# ids of the chain walk, with each id's own status.
_FINAL_MAP = f"""
SELECT i.ipp AS ipp_source, r.final_ipp AS ipp_canonique,
       CASE WHEN bool_or({S.status('l.statut')} = 'ACTIF') THEN 'ACTIF' ELSE max({S.status('l.statut')}) END AS statut_nettoye
FROM (SELECT DISTINCT ipp FROM ipp_lifecycle) i
JOIN resolution r ON r.ipp = i.ipp
JOIN ipp_lifecycle l ON l.ipp = i.ipp
GROUP BY i.ipp, r.final_ipp
"""

PATIENT_MASTER_MULTI_HOP_SQL = (
    "WITH RECURSIVE resolution AS (" + MULTI_HOP_ID_RESOLUTION_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)
    + "), " + S.MASTER_CTES.replace(f"id_map AS ({S.ID_MAP})", f"id_map AS ({_FINAL_MAP})", 1)
    + " SELECT * FROM master"
)
