"""A dated history of each patient's FHIR document across master runs (type-2 history).

Runs are applied in date order. A run appends an event for each id that is new or whose
document changed since its last event, and a tombstone for each id that vanished. Events are
never rewritten; spans are derived from them: a span starts at an event and ends at the
key's next event. Reapplying a run date that is already applied changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unirecord.operators.selection import best_per_key
from unirecord.streaming.changelog import _exists

K = "ipp_canonique"
DOC = "patient_fhir_json"
EVENT_SCHEMA = T.StructType([
    T.StructField(K, T.StringType()),
    T.StructField(DOC, T.StringType()),
    T.StructField("run_date", T.DateType()),
])


class DocumentHistory:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def events_path(self) -> str:
        return f"{self.base}/events"

    def events(self) -> DataFrame:
        if not _exists(self.spark, self.events_path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.events_path)

    def _marker(self, run_date: dt.date) -> str:
        return f"{self.base}/_done/run_date={run_date.isoformat()}"

    def last_run(self) -> dt.date | None:
        if not _exists(self.spark, f"{self.base}/_done"):
            return None
        row = self.spark.read.format("text").load(f"{self.base}/_done").agg(F.max("run_date")).first()
        return row[0] if row and row[0] else None

    def apply_run(self, master: DataFrame, run_date: dt.date) -> bool:
        """Record the documents of one master run (null ids are left out). False if already applied."""
        last = self.last_run()
        if last is not None and run_date <= last:
            return False
        state = best_per_key(self.events(), K, [F.col("run_date").desc()]).where(F.col(DOC).isNotNull())
        run = master.where(F.col(K).isNotNull()).select(K, DOC)
        s = state.select(F.col(K).alias("sk"), F.col(DOC).alias("sdoc"))
        joined = run.join(s, run[K] == s["sk"], "full")
        new_or_changed = joined.where(F.col(K).isNotNull() & (F.col("sk").isNull() | (F.col(DOC) != F.col("sdoc"))))
        vanished = joined.where(F.col(K).isNull())
        events = new_or_changed.select(K, DOC).unionByName(
            vanished.select(F.col("sk").alias(K), F.lit(None).cast("string").alias(DOC)))
        events.withColumn("run_date", F.lit(run_date)).write.mode("append").parquet(self.events_path)
        self.spark.range(1).select(F.lit(run_date.isoformat()).alias("value")).write.mode("append").text(
            self._marker(run_date))
        return True

    def spans(self) -> DataFrame:
        """One row per id and unbroken span with the same document."""
        w = Window.partitionBy(K).orderBy("run_date")
        # A retried run may have appended the same events twice; identical events collapse.
        e = self.events().distinct().withColumn("valid_to", F.lead("run_date").over(w))
        return e.where(F.col(DOC).isNotNull()).select(
            K, DOC, F.col("run_date").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"))
