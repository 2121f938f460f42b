"""The command line runs jobs and reports a failed gate with its own exit code."""

from shoplens.__main__ import main


def test_cli_jobs(spark, sf_dir, tmp_path, capsys):
    assert main(["daily-refresh", "--raw", sf_dir, "--out", str(tmp_path / "sales")]) == 2
    assert "quality gate failed" in capsys.readouterr().err
    assert main(["load-raw", "--raw", sf_dir, "--out", str(tmp_path / "raw")]) == 0
    assert main(["quality-results", "--raw", sf_dir, "--out", str(tmp_path / "q"), "--run-id", "r1"]) == 0
    assert spark.read.parquet(str(tmp_path / "q")).count() == 17
