"""Tests for running jobs from the command line."""

import datetime as dt

import pytest

from wardline import cli


def test_every_job_supports_help(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(arguments)
        assert exc_info.value.code == 0
    assert "--recall-target" in capsys.readouterr().out


def test_parser_applies_option_types_and_defaults():
    options = cli.build_parser().parse_args(
        ["consistent_timeline", "--data-dir", "a", "b", "--last-day", "2020-01-31"]
    )
    assert options.data_dir == ["a", "b"]
    assert (options.first_day, options.last_day) == (
        dt.date(2018, 1, 1),
        dt.date(2020, 1, 31),
    )


def test_result_is_printed_or_saved(spark, awkward, tmp_path, capsys):
    arguments = ["hospital_summary", "--data-dir", str(awkward), "--hospital", "évreux"]
    assert cli.main(arguments) == 0
    assert "évreux" in capsys.readouterr().out
    assert cli.main([*arguments, "--save", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).first().hospital == "évreux"


def test_highest_option_sorts_result_descending(spark, awkward, capsys):
    assert (
        cli.main(
            [
                "patient_history",
                "--data-dir",
                str(awkward),
                "--highest",
                "patient_id",
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert " 69|" in capsys.readouterr().out


def test_missing_table_is_reported(spark, tmp_path, caplog):
    assert cli.main(["eda_report", "--data-dir", str(tmp_path)]) == 1
    assert "Table 'encounters' is absent" in caplog.text
