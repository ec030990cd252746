from tillframe.__main__ import main
from tillframe.jobs.registry import all_jobs


def test_catalog_lists_documented_jobs():
    jobs = all_jobs()
    assert "sales_by_state" in jobs and "customer_balance" in jobs
    assert all(fn.__doc__ for fn in jobs.values())


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "films")
    assert main(["run", "films_per_category", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf001]) == 2


def test_list_prints_every_job_once(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(all_jobs())
    assert any(line.startswith("sales_by_state ") for line in lines)
