"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from salesline.__main__ import jobs, main


def test_runs_one_job(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "by_day")
    assert main(["sales_by_day", sf_small, out]) == 0
    assert spark.read.parquet(out).count() == jobs()["sales_by_day"](spark, sf_small).count()
