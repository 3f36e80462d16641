"""The command-line runner lists jobs and writes a job's result."""

from tallyhub.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_products_per_year: " in out
    assert len(out.strip().splitlines()) == len(available_jobs())


def test_writes_a_result(spark, data_dir, scratch):
    target = f"{scratch}/out"
    assert main(["runway_flight_counts", f"{data_dir}/sf0.001", "--out", target]) == 0
    assert spark.read.parquet(target).columns == ["runway_no", "capacity", "total_flights"]
