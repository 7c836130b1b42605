"""The command-line entry point lists jobs and runs one."""

from __future__ import annotations

from tests.conftest import data_dir
from waypoint.__main__ import available, main


def test_lists_every_runnable_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "top_airlines" in listed and "airport_rank" in listed and "filter_compound" in listed
    assert "read_table" not in available()


def test_runs_a_job_into_a_parquet_folder(spark, scratch):
    out = f"{scratch}/cli-top-airlines"
    assert main(["top_airlines", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
