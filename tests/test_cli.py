"""The command line runs reports and the stored builds."""

from __future__ import annotations

import os

import pytest

from loanstar import __main__ as cli


def test_report_names_cover_the_portfolio_reports():
    names = cli.available_reports()
    for name in ("portfolio_at_risk_by_branch", "latest_loan_state", "arrears_roll_rates", "validate_loan_records"):
        assert name in names


def test_run_report_writes_a_new_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "par")
    cli.run_report(spark, "portfolio_at_risk_by_branch", small_dir, out, None)
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.run_report(spark, "portfolio_at_risk_by_branch", small_dir, out, None)  # never overwrites


def test_unknown_report_is_refused(spark):
    with pytest.raises(SystemExit):
        cli.run_report(spark, "no_such_report", "x", "y", None)
