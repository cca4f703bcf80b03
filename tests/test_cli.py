"""The command-line runner."""

import os

import pytest

from ledgerlens.__main__ import job_names, main
from tests.conftest import tables_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "top_miners" in listed and "_tx" not in listed


def test_runs_a_job_into_a_new_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "miners")
    assert main(["top_miners", tables_dir("sf0.001"), out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        main(["top_miners", tables_dir("sf0.001"), out])
