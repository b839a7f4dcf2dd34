"""Cleaning: type and tidy staged loan, borrower and branch rows.

Each cleaner is one ``select`` over the staged text: keys are upper-cased and trimmed, names
and categories title-cased, dates guarded by their shape, numbers cast to fixed decimals and
integers. Rows are neither dropped nor deduplicated here; that is the dimensions' and the
fact's job. With ``strict=True`` the first value that fails its cast stops the job.

The matching ``validate_*`` reports list the values a strict build would reject, one row per
failing (row, column), so a strict run can be fixed before it fails.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.functions import (
    cast_failure,
    guarded_date,
    normalize_code,
    title_case,
    to_decimal,
    to_int,
    to_text,
    trim_text,
)

MONEY = (12, 2)
RATE = (5, 2)
DAYS = (6, 2)

# Typed columns of the staged tables and their strict cast targets, for quarantine reports.
LOAN_CASTS = (
    ("disbursement_date", "date"),
    ("maturity_date", "date"),
    ("loan_amount", "decimal(12,2)"),
    ("interest_rate", "decimal(5,2)"),
    ("installment_amount", "decimal(12,2)"),
    ("outstanding_balance", "decimal(12,2)"),
    ("days_past_due", "decimal(6,2)"),
    ("amount_overdue", "decimal(12,2)"),
    ("delinquency_start_date", "date"),
    ("default_flag", "int"),
)
BORROWER_CASTS = (("dob", "date"), ("credit_score", "int"))
BRANCH_CASTS = (("opened_date", "date"),)


@cache
def loan_columns(strict: bool = True) -> tuple:
    """The cleaned loan columns as expressions over a staged loan row. Kept, as small batches take less time than building them."""
    c = F.col
    return (
        normalize_code(c("loan_id")).alias("loan_id"),
        normalize_code(c("customer_id")).alias("customer_id"),
        normalize_code(c("branch_id")).alias("branch_id"),
        title_case(c("loan_product")).alias("loan_product"),
        guarded_date(c("disbursement_date"), strict).alias("disbursement_date"),
        guarded_date(c("maturity_date"), strict).alias("maturity_date"),
        to_decimal(c("loan_amount"), *MONEY, strict=strict).alias("loan_amount"),
        to_decimal(c("interest_rate"), *RATE, strict=strict).alias("interest_rate"),
        to_decimal(c("installment_amount"), *MONEY, strict=strict).alias("installment_amount"),
        to_decimal(c("outstanding_balance"), *MONEY, strict=strict).alias("outstanding_balance"),
        to_text(c("loan_status")).alias("loan_status"),
        to_decimal(c("days_past_due"), *DAYS, strict=strict).alias("days_past_due"),
        to_decimal(c("amount_overdue"), *MONEY, strict=strict).alias("amount_overdue"),
        guarded_date(c("delinquency_start_date"), strict).alias("delinquency_start_date"),
        to_int(c("default_flag"), strict).alias("default_flag"),
    )


def clean_loans(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per staged loan row; ``keep`` carries extra staged columns unchanged."""
    return raw.select(*loan_columns(strict), *keep)


def clean_customers(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per staged borrower row; ``keep`` carries extra staged columns unchanged."""
    c = F.col
    return raw.select(
        normalize_code(c("customer_id")).alias("customer_id"),
        title_case(c("customer_name")).alias("customer_name"),
        normalize_code(c("gender")).alias("gender"),
        guarded_date(c("dob"), strict).alias("dob"),
        title_case(c("marital_status")).alias("marital_status"),
        title_case(c("employment_status")).alias("employment_status"),
        trim_text(c("income_bracket")).alias("income_bracket"),
        title_case(c("region")).alias("region"),
        to_int(c("credit_score"), strict).alias("credit_score"),
        *keep,
    )


def clean_branches(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per staged branch row; ``keep`` carries extra staged columns unchanged."""
    c = F.col
    return raw.select(
        normalize_code(c("branch_id")).alias("branch_id"),
        title_case(c("branch_name")).alias("branch_name"),
        title_case(c("region")).alias("region"),
        title_case(c("country")).alias("country"),
        title_case(c("manager_name")).alias("manager_name"),
        guarded_date(c("opened_date"), strict).alias("opened_date"),
        title_case(c("branch_type")).alias("branch_type"),
        *keep,
    )


def cast_failures(raw: DataFrame, key: str, casts: tuple[tuple[str, str], ...]) -> DataFrame:
    """Quarantine rows: one per (staged row, column) whose value the strict cast rejects.

    The typed columns are packed into an array of (column, value, reason), filtered and
    exploded: a single narrow pass with no shuffle.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("raw_value"),
                cast_failure(F.col(name), target).alias("reason"),
            )
            for name, target in casts
        ]
    )
    failures = raw.select(
        F.col("filename"),
        F.col("loaded_at"),
        F.col(key).cast("string").alias("raw_key"),
        F.explode(F.filter(entries, lambda e: e["reason"].isNotNull())).alias("failure"),
    )
    return failures.select(
        "filename",
        "loaded_at",
        "raw_key",
        F.col("failure.column_name").alias("column_name"),
        F.col("failure.raw_value").alias("raw_value"),
        F.col("failure.reason").alias("reason"),
    )


def validate_loans(raw: DataFrame) -> DataFrame:
    """Staged loan values a strict clean would reject, with the reason."""
    return cast_failures(raw, "loan_id", LOAN_CASTS)


def validate_customers(raw: DataFrame) -> DataFrame:
    """Staged borrower values (birth date, credit score) a strict clean would reject."""
    return cast_failures(raw, "customer_id", BORROWER_CASTS)


def validate_branches(raw: DataFrame) -> DataFrame:
    """Staged branch opening dates a strict clean would reject."""
    return cast_failures(raw, "branch_id", BRANCH_CASTS)
