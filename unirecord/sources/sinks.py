"""Output sinks that replace a previous result without deleting anything.

Each write goes to a fresh, immutable run folder ``<base>/_runs/run=<run id>``, which plain reads of
``<base>`` don't see; run ids sort by time. Once a run is written and has passed its checks, a marker
``<base>/_committed/run=<run id>`` makes it current, and readers are switched to it:

* Tables are read by their name in the catalog. Its location moves to the new run in one step, so a
  query sees the previous run or the new one, never both, and a running query keeps its files.
* Exports, and tables written to a folder that the caller names, are read as folders, by programs that
  know no catalog. The one run that such a folder shows, ``<base>/run=<run id>``, is moved aside before
  the new one takes its place.

Older runs are kept for audit and rollback; pruning them is a retention decision left to the platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unirecord.session import new_run_id, output_root

RUN_COLUMN = "run"

# CSV as the exports need it: header, double-quote quoting with doubled inner quotes, values
# written untrimmed, ISO dates, null as an empty unquoted field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}
# Reading back: the same options, strict, and quoted line breaks kept inside their value.
CSV_READ_BACK_OPTIONS = {k: v for k, v in CSV_WRITE_OPTIONS.items()} | {"mode": "FAILFAST", "multiLine": "true"}


#: Marks tables of the catalog that this library publishes.
PUBLISHED = "Published by unirecord; its location is the current run"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and its path class."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


class VersionedFolder:
    """A folder of immutable runs of one result; the newest committed run is current.

    ``table``: the name under which the catalog shows the current run, if any.
    ``in_sight``: whether plain reads of the folder find the current run of a published table.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", options: dict | None = None,
                 table: str | None = None, in_sight: bool = False):
        self.spark = spark
        self.table = table
        self.in_sight = in_sight
        self.base = base.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def write(self, df: DataFrame, run_id: str | None = None) -> str:
        """Write ``df`` as a new run and return the run id."""
        run_id = run_id or new_run_id()
        path = f"{self.base}/_runs/{RUN_COLUMN}={run_id}"
        df.write.format(self.fmt).options(**self.options).mode("errorifexists").save(path)
        return run_id

    def path(self, run_id: str) -> str:
        """Where a run lies now: in sight, as the current run of an export, or among the others."""
        shown = f"{self.base}/{RUN_COLUMN}={run_id}"
        files, make = _file_system(self.spark, shown)
        return shown if files.exists(make(shown)) else f"{self.base}/_runs/{RUN_COLUMN}={run_id}"

    def show(self, run_id: str) -> None:
        """Make a run the only one that a plain read or listing of the folder finds."""
        files, make = _file_system(self.spark, self.base)
        moves = [(old.getPath().toString(), f"{self.base}/_runs/{old.getPath().getName()}")
                 for old in files.globStatus(make(f"{self.base}/{RUN_COLUMN}=*")) or []]
        moves.append((f"{self.base}/_runs/{RUN_COLUMN}={run_id}", f"{self.base}/{RUN_COLUMN}={run_id}"))
        for source, target in moves:
            if not files.rename(make(source), make(target)):
                raise OSError(f"could not move {source} to {target}")

    def point_table(self, run_id: str) -> None:
        """Let the catalog's table read a run from now on."""
        path = self.path(run_id)
        schema = self.spark.read.format(self.fmt).options(**self.options).load(path).schema
        if not self.spark.catalog.tableExists(self.table):
            self.spark.catalog.createTable(self.table, path, self.fmt, schema, PUBLISHED, **self.options)
            return
        if self.spark.catalog.getTable(self.table).description != PUBLISHED:
            raise ValueError(f"the catalog has another table named {self.table}")
        if self.spark.table(self.table).schema != schema:
            raise ValueError(f"{self.table} has other columns than run {run_id}; drop the table to publish the new ones")
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{location}'")

    def commit(self, run_id: str) -> str:
        """Mark a written run as current for readers."""
        marker = self.spark.range(1).select(F.lit(run_id).alias("value"))
        marker.write.mode("errorifexists").text(f"{self.base}/_committed/{RUN_COLUMN}={run_id}")
        return run_id

    def committed_runs(self) -> DataFrame:
        schema = T.StructType([T.StructField("value", T.StringType())])
        return self.spark.read.schema(schema).text(f"{self.base}/_committed/{RUN_COLUMN}=*")

    def latest_run(self) -> str | None:
        """The newest committed run id, or None when nothing was committed yet."""
        try:
            row = self.committed_runs().agg(F.max("value")).first()
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row[0] if row else None

    def read(self, schema: T.StructType | None = None, run_id: str | None = None) -> DataFrame:
        """The rows of one run (default: the newest committed run), without the run column."""
        run_id = run_id or self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.base}")
        path = self.path(run_id)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)


def target_folder(spark: SparkSession, name: str, out: str | None = None) -> VersionedFolder:
    """Where a job publishes its result: ``out``, or the table ``name`` of the catalog, under the warehouse folder."""
    if out:
        return VersionedFolder(spark, out, in_sight=True)
    return VersionedFolder(spark, f"{output_root(spark)}/unirecord/{name}", table=name)


def publish(df: DataFrame, folder: VersionedFolder, json_columns=(), unique_key: str | None = None) -> DataFrame:
    """Write ``df`` as a new run, check it, commit, and return the run as written.

    Checks (JSON columns parse, key unique) run on the written files, so the plan is computed
    once. A run that fails a check is never committed, so readers keep seeing the previous
    result; its folder stays for inspection.
    """
    run_id = folder.write(df)
    written = folder.read(df.schema, run_id)
    bad_json, repeated = _run_problems(written, json_columns, unique_key)
    if bad_json:
        raise ValueError(f"{folder.base} run {run_id}: JSON column(s) {json_columns} do not parse")
    if repeated:
        raise ValueError(f"{folder.base} run {run_id}: key {unique_key} is not unique")
    folder.commit(run_id)
    if folder.table:
        folder.point_table(run_id)
    if folder.in_sight:
        folder.show(run_id)
        return folder.read(df.schema, run_id)
    return written


def _run_problems(written: DataFrame, json_columns, unique_key) -> tuple[int, int]:
    """Rows with unparseable JSON and keys seen more than once, counted in one pass."""
    if not json_columns and not unique_key:
        return 0, 0
    bad = F.lit(False)
    for c in json_columns:
        bad = bad | (F.col(c).isNotNull() & F.try_parse_json(F.col(c)).isNull())
    flagged = written.select((F.col(unique_key) if unique_key else F.lit(None)).alias("__k"),
                             bad.cast("int").alias("__bad"))
    if unique_key:
        per_key = flagged.groupBy("__k").agg(F.count(F.lit(1)).alias("n"), F.sum("__bad").alias("bad"))
        row = per_key.agg(F.sum("bad").alias("bad"), F.count_if(F.col("n") > 1).alias("rep")).first()
    else:
        row = flagged.agg(F.sum("__bad").alias("bad"), F.lit(0).alias("rep")).first()
    return int(row["bad"] or 0), int(row["rep"] or 0)


def _export(df: DataFrame, folder: VersionedFolder, fmt: str, options: dict) -> str:
    folder.fmt, folder.options = fmt, dict(options)
    run_id = folder.commit(folder.write(df))
    folder.show(run_id)
    return run_id


def write_csv(df: DataFrame, folder: VersionedFolder) -> str:
    """Write ``df`` as UTF-8 CSV with a header, as the one run that ``folder`` shows."""
    return _export(df, folder, "csv", CSV_WRITE_OPTIONS)


def write_ndjson_lines(df: DataFrame, column: str, folder: VersionedFolder) -> str:
    """Write one text line per row (the JSON document in ``column``) as the one run that ``folder`` shows."""
    return _export(df.select(F.col(column).alias("value")), folder, "text", {"lineSep": "\n", "encoding": "UTF-8"})
