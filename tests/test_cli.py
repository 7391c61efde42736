"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from trendlens.__main__ import main
from tests.conftest import data_dir


def test_runs_a_job_to_parquet(spark, scratch):
    out = f"{scratch}/result"
    assert main(["most_active_users", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
