"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os

from conftest import data_root
from unirecord.__main__ import main


def test_runs_a_job_and_saves_it(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "summary")
    assert main(["master_summary", os.path.join(data_root(), "sf0.001"), "--save", out]) == 0
    assert "wrote" in capsys.readouterr().out
    assert spark.read.parquet(out + "/run=*").count() == 1
