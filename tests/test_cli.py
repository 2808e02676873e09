"""Tests for the command-line interface."""

from __future__ import annotations

import re

import pytest

from rowguard import cli
from tests.practice import CLERK, LOADER


@pytest.fixture
def rowguard(spark, monkeypatch, capsys):
    """Provide a CLI runner on the test session that returns (exit code, output without spaces)."""
    monkeypatch.setattr(cli, "open_session", lambda master: spark)

    def run_cli(*args):
        exit_code = cli.main(args)
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run_cli


def test_seed_verify_and_query(rowguard, schema_name, practice_csv_dir):
    schema_args = ("--catalog", "spark_catalog", "--schema", schema_name)
    exit_code, output = rowguard(
        "seed", *schema_args, "--identity", LOADER, "--csv-dir", practice_csv_dir
    )
    assert exit_code == 0 and "|patient_claims_with_abac|87|" in output
    _, output = rowguard(
        "verify", *schema_args, "--identity", CLERK, "--patient", "P0003"
    )
    assert f"|patient_claims|{CLERK}|100|6|" in output
    assert f"|patient_claims_with_abac|{CLERK}|94|0|" in output
    query = "SELECT count(*) FROM patient_claims_with_abac"
    assert "|94|" in rowguard("sql", *schema_args, "--identity", CLERK, query)[1]


@pytest.mark.parametrize(
    "mistake",
    [("--schema", " "), ("--column-tag-key", "a-b"), ("--csv-dir", "/no/such/folder")],
)
def test_invalid_option_prints_single_line_error_and_exits_with_code_one(
    rowguard, practice_csv_dir, mistake
):
    base_args = (
        "--catalog",
        "spark_catalog",
        "--schema",
        "unused",
        "--csv-dir",
        practice_csv_dir,
    )
    exit_code, output = rowguard("seed", *base_args, *mistake)
    assert exit_code == 1 and re.fullmatch(r"rowguard:.*\n", output)


def test_plan_accepts_parameters_as_cli_options(spark, rowguard, clinic_dir, tmp_path):
    output_path = str(tmp_path / "preview")
    options = ("--data-dir", clinic_dir, "--rows", "3", "--save-to", output_path)
    assert rowguard("run", "preview", *options)[0] == 0
    assert spark.read.parquet(output_path).count() == 3


def test_help_lists_plans(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert "The claims that a user may see." in capsys.readouterr().out
