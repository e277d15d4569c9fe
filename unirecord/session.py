"""Where jobs put intermediate and output data, read from the caller's session.

Iterative jobs cut their lineage by checkpointing into ``spark.checkpoint.dir``, which on a
cluster must name a shared folder. Only a local-mode session without that setting gets a
private temporary folder; a cluster session without it is an error, because a machine-local
folder is not visible to other executors. Results go to the warehouse folder, or beneath the
checkpoint folder where executors and driver don't share the warehouse.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
import warnings

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    pass


class MissingOutputDir(RuntimeError):
    pass


#: Where an application with a local warehouse folder writes, once that folder was tried.
_tried_roots: dict[tuple[str, str], str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if needed (local mode only)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="unirecord-checkpoints-"))
        return sc.getCheckpointDir()
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a folder shared by all executors before running iterative jobs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder so later iterations start from files.

    A reliable checkpoint survives the loss of an executor, unlike cached or local blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _reaches_driver(spark: SparkSession, folder: str) -> bool:
    """Whether the driver finds what executors write to a folder, tried with one small file a task."""
    tasks = spark.sparkContext.defaultParallelism
    trial = f"{folder}/_trial_{new_run_id()}"
    try:
        spark.range(0, tasks, 1, tasks).write.parquet(trial)
        return len(spark.read.schema("id long").parquet(trial).inputFiles()) == tasks
    except (Py4JJavaError, PySparkException):  # executors can't write there, or the driver has no such folder
        return False
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(trial)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _beside_checkpoints(spark: SparkSession, warehouse: str) -> str:
    """A folder for results beneath the checkpoint folder, the same one in each session."""
    try:
        root = f"{checkpoint_dir(spark).rpartition('/')[0]}/warehouse"  # Spark adds a folder for each session
    except MissingCheckpointDir:
        raise MissingOutputDir("set spark.sql.warehouse.dir to a folder shared by all executors before running jobs that write") from None
    warnings.warn(f"executors and driver don't share {warehouse}: results go to {root}; set spark.sql.warehouse.dir to choose another folder")
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder of tables the jobs publish: the session's warehouse folder.

    Spark's default for it is a local folder, as others may be. Not every cluster shares that, so it is tried
    before a cluster session first writes there: files that only executors see would be lost. If it isn't
    shared, results go beneath the checkpoint folder, which must be.
    """
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local" or not root.startswith(("file:", "/")):
        return root
    tried = (spark.sparkContext.applicationId, root)
    if tried not in _tried_roots:
        _tried_roots[tried] = root if _reaches_driver(spark, root) else _beside_checkpoints(spark, root)
    return _tried_roots[tried]


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"
