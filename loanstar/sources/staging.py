"""Readers for the staged inputs: the raw loan, borrower and branch tables and landing lines.

Staged tables keep every CSV field as text exactly as delivered, plus the file each row came
from (``filename``) and when that file was loaded (``loaded_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOANS = "loan_records"
BORROWERS = "borrower_records"
BRANCHES = "branch_records"
LANDING_LINES = "landing_lines"
STAGED_TABLES = (LOANS, BORROWERS, BRANCHES)

# Columns of each staged table, in stored order.
LOAN_COLUMNS = (
    "loan_id", "customer_id", "branch_id", "loan_product", "disbursement_date", "maturity_date",
    "loan_amount", "interest_rate", "installment_amount", "outstanding_balance", "loan_status",
    "days_past_due", "amount_overdue", "delinquency_start_date", "default_flag", "officer_note",
)
BORROWER_COLUMNS = (
    "customer_id", "customer_name", "gender", "dob", "marital_status", "employment_status",
    "income_bracket", "region", "credit_score",
)
BRANCH_COLUMNS = (
    "branch_id", "branch_name", "region", "country", "manager_name", "opened_date", "branch_type",
)
SOURCE_COLUMNS = ("filename", "loaded_at")
KEY_COLUMN = {LOANS: "loan_id", BORROWERS: "customer_id", BRANCHES: "branch_id"}


def staged_path(staging_dir: str, name: str) -> str:
    """Path of a staged table's Parquet data."""
    return f"{staging_dir.rstrip('/')}/{name}.parquet"


def read_staged(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    """Scan one staged table (Parquet) from ``staging_dir``."""
    return spark.read.parquet(staged_path(staging_dir, name))


def read_loans(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged loan rows."""
    return read_staged(spark, staging_dir, LOANS)


def read_borrowers(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged borrower rows."""
    return read_staged(spark, staging_dir, BORROWERS)


def read_branches(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The branch table: a few dozen rows that do not grow with the portfolio, read as is."""
    return read_staged(spark, staging_dir, BRANCHES)


def read_landing_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Raw landing CSV lines: ``(file_path, line_no, line)``."""
    return read_staged(spark, staging_dir, LANDING_LINES)
