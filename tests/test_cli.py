"""Test the command-line interface."""

import json

import pytest

from reelmart import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_run_prints_result(sample_dir, capsys):
    cli.main(["run", "busiest_month", "--data", sample_dir])
    assert "num_releases" in capsys.readouterr().out


def test_flags_override_settings_file(spark, sample_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    output_dir = str(tmp_path / "out")
    settings_path.write_text(json.dumps({"k": 9, "title_type": "TV Show"}))
    flags = [
        "--data",
        sample_dir,
        "--settings",
        str(settings_path),
        "--set",
        "k=3",
        "--output",
        output_dir,
    ]
    cli.main(["run", "longest_release_gap", *flags])
    assert spark.read.parquet(output_dir).count() == 3


@pytest.mark.parametrize(
    "flags", [["--set", "colour=red"], ["--set", "k"], ["--target", "here"]]
)
def test_rejects_invalid_setting_before_running_job(flags, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "busiest_month", *flags])
    assert "error:" in capsys.readouterr().err
