"""Warehouse builds from a folder of staged tables: cleaned tables, star schema and mart.

These are the entry points a scheduled job calls. Each returns a lazy DataFrame; nothing is
stored here (see :mod:`loanstar.plans.refresh` for the stored, atomically replaced build).
``strict`` follows the cleaning rules: ``True`` stops at the first uncastable value, ``False``
turns such values into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import cleaning, warehouse
from loanstar.sources import staging


def clean_loan_records(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Every staged loan row, typed and tidied."""
    return cleaning.clean_loans(staging.read_loans(spark, staging_dir), strict)


def clean_borrower_records(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Every staged borrower row, typed and tidied."""
    return cleaning.clean_customers(staging.read_borrowers(spark, staging_dir), strict)


def clean_branch_records(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Every staged branch row, typed and tidied."""
    return cleaning.clean_branches(staging.read_branches(spark, staging_dir), strict)


def build_customer_dimension(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Borrower dimension: cleaned borrowers with a usable key, hashed key and mapped gender."""
    return warehouse.dim_customers(clean_borrower_records(spark, staging_dir, strict))


def build_branch_dimension(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Branch dimension: cleaned branches with a usable key and hashed key."""
    return warehouse.dim_branches(clean_branch_records(spark, staging_dir, strict))


def build_loan_fact(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Loan fact: cleaned loans with a usable loan key, hashed keys and arrears buckets."""
    return warehouse.fact_loans(clean_loan_records(spark, staging_dir, strict))


def star_schema(spark: SparkSession, staging_dir: str, strict: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact, customers, branches) built from one staging folder."""
    return (
        build_loan_fact(spark, staging_dir, strict),
        build_customer_dimension(spark, staging_dir, strict),
        build_branch_dimension(spark, staging_dir, strict),
    )


def build_loan_mart(spark: SparkSession, staging_dir: str, strict: bool = True) -> DataFrame:
    """Loan-level mart: the star join with default status, at-risk ratio and month rank."""
    return warehouse.loan_mart(*star_schema(spark, staging_dir, strict))


def report_mart(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The mart's rows as reports read them: bad values are NULL, and there is no month rank, for which the rows have to be stored."""
    return warehouse.star_join(*star_schema(spark, staging_dir, strict=False))
