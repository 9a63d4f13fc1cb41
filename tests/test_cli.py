"""Tests for the command-line interface."""

import pytest

from careloom.cli import main
from tests.clinic import values, visit


@pytest.fixture
def run(spark, clinic, target_dir):
    source_dir = clinic(hiv_summary=[visit(1, 1)], infant_summary=[visit(2, 2)])
    return lambda *args: main([*args, "--source", source_dir, "--target", target_dir])


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "care_docket_build             Publish the eighteen extracts"
        in capsys.readouterr().out
    )


def test_run_publishes_report_to_table_named_after_job(run, warehouse, capsys):
    run("run", "site_status_counts", "--as-of", "2023-12-01")
    assert values(warehouse.table("site_status_counts").read(), "StatusAtCCC") == [
        "ltfu"
    ]
    assert capsys.readouterr().out == "1 rows\n"


def test_refresh_applies_cli_settings(run, warehouse):
    run("refresh", "infant_extract", "--as-of", "2023-04-30", "--emr", "Records")
    assert values(warehouse.table("infant_extract").read(), "Emr") == ["Records"]


def test_repeated_upload_reports_no_changes(run, capsys):
    run("run", "visit_extract", "--as-of", "2023-04-30")
    for _ in range(2):
        run("upload", "export_visits", "--batch", "4")
    assert capsys.readouterr().out == "1 rows\n1 rows\n0 rows\n"


def test_validate_does_not_build_missing_tables(run):
    with pytest.raises(FileNotFoundError, match="patient_extract"):
        run("validate")


def test_rejects_option_unsupported_by_job(run):
    with pytest.raises(SystemExit, match="takes no batch"):
        run("run", "infant_extract", "--batch", "2")


@pytest.mark.parametrize("job, needed", [("second_visit", "--period")])
def test_requires_explicit_reporting_date(run, job, needed):
    with pytest.raises(SystemExit, match=needed):
        run("run", job)
