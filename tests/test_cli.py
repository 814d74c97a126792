"""The command-line entry point."""

from pitchside.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs())
    assert {"stage_gameweeks", "load_history", "train_forest", "live_player_form"} <= set(listed)


def test_runs_a_job_and_stores_it(spark, tiny, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["player_summary", "--tables", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_loads_a_folder_of_csv_files(spark, tmp_path):
    folder = tmp_path / "feed/L/2020-21/gws"
    folder.mkdir(parents=True)
    (folder / "gw3.csv").write_text("name,team\nAnn,T\n")
    out = str(tmp_path / "out")
    assert main(["--csv-folder", str(tmp_path / "feed"), "--out", out]) == 0
    assert [(r["name"], r.GW, r.league) for r in spark.read.parquet(out).collect()] == [("Ann", 3, "L")]
