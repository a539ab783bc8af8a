"""The command line lists the jobs and runs one into a Parquet output."""

from __future__ import annotations

from lakeferry import cli
from lakeferry.session import run_dir
from tests.helpers import data_dir


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "contracts_enrich" in names and names == sorted(names)


def test_run_one_job(spark):
    out = f"{run_dir(spark, 'cli')}/totals"
    assert cli.main(["contracts_daily_totals", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir('sf0.001')}/contracts.parquet").selectExpr("cast(CREATEDATE as date)").distinct().count()
