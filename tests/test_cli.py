"""The command line runs a job and writes its result."""

from __future__ import annotations

from conftest import rows
from encore.__main__ import job_names, main
from encore.plans import jobs
from encore.plans.warehouse import stored


def test_run_writes_the_job_result(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    assert "vw_songplays_genres" in job_names()
    assert main(["run", "vw_songplays_genres", "--root", root, "--out", f"{scratch}/out"],
                spark=spark) == 0
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(jobs.vw_songplays_genres(spark,
                                                                                        root))


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert "ingest_songplays" in capsys.readouterr().out


def test_refresh_builds_the_warehouse(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.001"
    assert main(["refresh", "--root", root, "--out", f"{scratch}/warehouse"], spark=spark) == 0
    assert "dim_artists" in capsys.readouterr().out
    assert stored(spark, f"{scratch}/warehouse", "quality_report").count() == 31
