"""The command-line runner stores a job's result in a new folder."""

import pyarrow.parquet as pq

from tremorlake.cli import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "region_year_stats" in capsys.readouterr().out.split()


def test_runs_a_job(spark, sf01, tmp_path):
    out = str(tmp_path / "view")
    assert main(["region_year_stats", sf01, out]) == 0
    assert pq.read_table(out).num_rows == JOBS["region_year_stats"](spark, sf01).count()
