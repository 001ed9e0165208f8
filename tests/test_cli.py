"""Tests for CLI commands and exit codes."""

import pytest

from marginkit import Store
from marginkit.cli import JOBS, main


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_failing_checks_do_not_fail_the_run(run, awkward, target):
    assert "negative_payment_amount" in run(
        "validate", "--export", awkward, "--target", target
    )


def test_unreadable_table_fails_the_run(spark, tmp_path, target):
    assert main(["validate", "--export", str(tmp_path), "--target", target]) == 1
    assert main(["all", "--export", str(tmp_path), "--warehouse", target]) == 1
    assert Store(spark, target).snapshot().names == []


def test_setup_then_query_and_sql(run, clean, target):
    assert "ad_impression" in run("setup", "--export", clean, "--warehouse", target)
    assert "13.7365" in run("query", "--warehouse", target, "--as-of", "2024-03-15")
    statement = "SELECT sum(gross_revenue) FROM vw_monthly_revenue_by_plan"
    assert "143.98" in run("sql", statement, "--warehouse", target)


def test_seed_backup_restore_and_run(spark, run, tmp_path, target):
    run("seed", "--warehouse", target, "--users", 40)
    backup_path = run("backup", tmp_path / "backups", "--warehouse", target).strip()
    run("restore", backup_path, "--warehouse", tmp_path / "copy")
    run("compact", "--warehouse", tmp_path / "copy")
    run(
        "run",
        "plan_mix",
        "--warehouse",
        tmp_path / "copy",
        "--output",
        tmp_path / "mix",
    )
    plan_mix = spark.read.parquet(str(tmp_path / "mix")).collect()
    assert sorted(row.users for row in plan_mix) == [2, 6, 32]


def test_lists_every_job_with_its_description(run):
    assert run("jobs").splitlines()[::2] == list(JOBS)
