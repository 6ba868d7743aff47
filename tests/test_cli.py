"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

import pytest

from clicklens.__main__ import main


def test_list_and_run(spark, data_root, capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_categories" in names and "run_pending_tasks" in names
    out = os.path.join(tempfile.mkdtemp(prefix="clicklens-cli-"), "top")
    assert main(["top_categories", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
