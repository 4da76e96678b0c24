"""Tests for running jobs from the command line."""

import inspect
from datetime import date

import pytest

from reelforge import cli
from reelforge.jobs import JOBS
from reelforge.plans.catalog_sql import CATALOG_ALL_SQL
from tests.support import assert_matches_sql

PARSER = cli.build_parser(today=date(2025, 1, 15))


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize("name", JOBS)
def test_cli_options_match_job_signature(name):
    signature = inspect.signature(JOBS[name])
    required_args = {
        "tconst": "tt1",
        "output_dir": "--output-dir=out",
        "since": "--since=2024-01-01",
    }
    required_args["keys"] = "tt1"
    args = [required_args[key] for key in signature.parameters if key in required_args]
    options = vars(PARSER.parse_args([name, "data", *args]))
    for cli_only_option in ("job", "master", "result", "show"):
        del options[cli_only_option]
    signature.bind("spark", **options)


def test_parses_option_types_and_defaults_run_date_to_today():
    def parse(command: str):
        return PARSER.parse_args(command.split())

    refetch_args = parse(
        "enrich_refetch d --output-dir o --cutoff 2024-12-01 --no-redo-undated"
    )
    assert (refetch_args.run_date, refetch_args.cutoff) == (
        date(2025, 1, 15),
        date(2024, 12, 1),
    )
    assert refetch_args.redo_undated is False
    assert parse("dense_core_sweep d --thresholds 3 10").thresholds == [3, 10]
    assert parse("ratings_upsert d --output-dir o --since 2024-12-01").since == date(
        2024, 12, 1
    )
    with pytest.raises(SystemExit):
        parse("ratings_upsert d --output-dir o")


def test_job_prints_and_writes_result(spark, run, awkward_dir, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    run(
        "catalog_all",
        awkward_dir,
        "--output-dir",
        tmp_path / "out",
        "--result",
        result_path,
    )
    assert "num_votes" in capsys.readouterr().out
    assert_matches_sql(spark.read.parquet(result_path), CATALOG_ALL_SQL, awkward_dir)


def test_missing_table_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("alias_summary", tmp_path)
    assert "There is no table title_akas" in capsys.readouterr().err
