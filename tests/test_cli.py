"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from stewardry.cli import main
from stewardry.jobs import JOBS
from tests.catalogs import csv_file, make_record

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_report_and_sql_run_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "extract.csv").write_bytes(
        csv_file([make_record(1), make_record(2, data_steward=" ")])
    )
    (tmp_path / "rules.json").write_text('{"high_min": 95}')
    options = [
        "--root",
        str(tmp_path),
        "--target",
        "prod",
        "--rules",
        str(tmp_path / "rules.json"),
    ]
    main(["refresh", str(tmp_path / "extract.csv"), *options])
    assert "database_governance_summary" in capsys.readouterr().out

    warehouse_path = str(tmp_path / "prod")
    output_path = str(tmp_path / "tiers")
    main(["run", "maturity_distribution", warehouse_path, "--output", output_path])
    assert spark.read.parquet(output_path).collect() == [("Medium", 1, 100.0)]

    main(
        [
            "sql",
            warehouse_path,
            "SELECT column_id FROM column_governance_detail WHERE unowned",
        ]
    )
    assert "C2" in capsys.readouterr().out
    main(["superseded", warehouse_path])
    assert capsys.readouterr().out == ""


def test_every_job_is_listed_and_documented(capsys, pytestconfig):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    job_docs = (pytestconfig.rootpath / "docs" / "jobs.md").read_text("utf-8")
    assert set(JOBS) <= set(job_docs.split("`"))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "silver_columns", "in"], "needs --root"),
        (["run", "exec_summary", "in", "--key", "a.b.c.d"], "does not take: key"),
        (["refresh", "in", "--root", "out", "--rules", "no such file"], "No such file"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
