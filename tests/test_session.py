"""Where jobs checkpoint and write: the session's shared folders, never local ones on a cluster."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from unirecord.session import MissingCheckpointDir, MissingOutputDir, checkpoint_dir, output_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, configured=None):
        self.master = master
        self._dir = None
        self._conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, master, configured=None, warehouse=None):
        self.sparkContext = _Context(master, configured)
        self.conf = _Conf({"spark.sql.warehouse.dir": warehouse or f"file:{os.getcwd()}/spark-warehouse"})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(MissingCheckpointDir):
        checkpoint_dir(_Session("yarn"))


def test_configured_shared_folder_is_used():
    assert checkpoint_dir(_Session("yarn", "hdfs:///shared/ck")) == "hdfs:///shared/ck"


def test_local_session_gets_a_private_folder():
    assert checkpoint_dir(_Session("local[4]")).startswith("/")


def test_running_session_keeps_its_folder(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


class _Cluster(_Session):
    """A cluster session with Spark's default warehouse, whose tasks run in a local one."""

    def __init__(self, master, spark):
        super().__init__(master)
        self.sparkContext.applicationId = f"{master} {os.getcwd()}"
        self.sparkContext.defaultParallelism = 3
        self.range, self.read, self._jvm, self._jsc = spark.range, spark.read, spark._jvm, spark._jsc


def test_cluster_session_without_shared_warehouse_is_refused(spark, scratch_dir, monkeypatch):
    monkeypatch.chdir(scratch_dir)
    write = DataFrameWriter.parquet

    def write_elsewhere(self, path, *args, **options):
        os.makedirs(path.removeprefix("file:"))  # what the driver sees: the folder, without the executors' files
        write(self, os.path.join(scratch_dir, "disk of an executor", os.path.basename(path)), *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_elsewhere)
    for master in ("yarn", "spark://host:7077"):
        with pytest.raises(MissingOutputDir):
            output_root(_Cluster(master, spark))
    assert output_root(_Session("yarn", warehouse="hdfs:///warehouse/")) == "hdfs:///warehouse"
    assert output_root(_Session("local[2]")).endswith("/spark-warehouse")


def test_cluster_session_may_share_the_default_warehouse(spark, scratch_dir, monkeypatch):
    monkeypatch.chdir(scratch_dir)
    for master in ("yarn", "spark://host:7077"):
        assert output_root(_Cluster(master, spark)) == f"file:{os.getcwd()}/spark-warehouse"
    assert os.listdir("spark-warehouse") == []  # the files of the trial are gone


def test_results_go_beside_the_checkpoints_if_the_warehouse_is_not_shared(spark, scratch_dir, monkeypatch):
    def refuse(self, path, *args, **options):
        spark.sql("SELECT raise_error('no such folder')").collect()  # as if executors couldn't write there

    monkeypatch.setattr(DataFrameWriter, "parquet", refuse)
    shared = os.path.join(scratch_dir, "checkpoints")
    for master, warehouse in (("yarn", f"file:{scratch_dir}/named"), ("local-cluster[3,2,1024]", f"{scratch_dir}/spark-warehouse")):
        session = _Cluster(master, spark)
        session.conf.values["spark.sql.warehouse.dir"] = warehouse
        session.sparkContext.setCheckpointDir(f"{shared}/of-this-session")
        with pytest.warns(UserWarning, match="results go to"):
            assert output_root(session) == f"{shared}/warehouse"
        assert output_root(session) == f"{shared}/warehouse"  # tried once
