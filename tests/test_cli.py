"""Tests for the command-line interface."""

import pytest

from grantloom import cli
from tests.support import csv_rows, write_tables


@pytest.fixture
def location(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    patents = [
        (str(n), None, None, None, year, None)
        for n, year in enumerate([1999, 2005, 2005])
    ]
    return write_tables(tmp_path, patents=patents)


def test_passes_options_to_query_and_prints_result(location, capsys):
    assert cli.main(["yearly_counts", location, "--years", "2000", "2010"]) == 0
    stdout = capsys.readouterr().out
    assert "2005" in stdout and "1999" not in stdout


def test_writes_full_result_to_csv(location, tmp_path):
    assert cli.main(["peak_year", location, "--to-csv", f"{tmp_path}/peak"]) == 0
    assert csv_rows(tmp_path / "peak") == [["year", "patent_count"], ["2005", "2"]]


def test_known_error_prints_message_and_returns_exit_code_one(location, capsys):
    assert cli.main(["top_inventors", location]) == 1
    assert "error: There is no table 'inventors'" in capsys.readouterr().err


def test_every_command_parses_with_its_defaults():
    parser = cli.build_parser()
    for name, function in cli.commands().items():
        assert parser.parse_args([name, "somewhere"]).function is function
