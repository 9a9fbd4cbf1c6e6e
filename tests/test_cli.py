"""The command-line runner lists jobs and runs one into a Parquet folder."""

import tempfile

from tapelake.__main__ import main
from tapelake.plans.catalog import JOBS


def test_list(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_job_to_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/count"
    main(["trade_count", sf001, "--out", out])
    assert spark.read.parquet(out).first()["trades"] == JOBS["trade_count"](spark, sf001).first()["trades"]
