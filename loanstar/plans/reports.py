"""Reports and model datasets, each built from a folder of staged tables.

Every report reads the staged tables and derives what it needs (mart, fact, dimensions,
current state) with Spark, so its work grows with the portfolio. Mart-based reports use the
lenient mart (uncastable values are NULL), as a report must not stop on one bad value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanstar.operators import (
    cashflow, cleaning, current_state, datasets, drift, entities, exposure, history, lineage, point_in_time, portfolio, quality, sketches, warehouse,
)
from loanstar.operators.relational import union_by_name
from loanstar.plans.warehouse import build_loan_fact, report_mart, star_schema
from loanstar.session import store_rows
from loanstar.sources import staging


# Model datasets ------------------------------------------------------------------------------


def build_training_set(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Labelled loans disbursed 2022-01-01 .. 2024-12-31 and at least six months old at ``as_of``."""
    return datasets.training_set(report_mart(spark, staging_dir), as_of)


def build_testing_set(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Labelled hold-out loans disbursed 2025-01-01 .. 2025-10-01, at least six months old."""
    return datasets.testing_set(report_mart(spark, staging_dir), as_of)


def build_inference_set(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Performing loans disbursed 2025-11-01 .. 2025-11-30, unlabelled, to be scored."""
    return datasets.inference_set(report_mart(spark, staging_dir))


def training_set_without_leaky_columns(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Training rows without the five arrears columns that define the label."""
    return datasets.training_set(report_mart(spark, staging_dir), as_of, drop_leaky=True)


def assign_ml_split(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Mart rows and defaults per dataset (training, testing, inference, none)."""
    return datasets.split_counts(report_mart(spark, staging_dir), as_of)


def build_point_in_time_training_set(spark: SparkSession, staging_dir: str, months: int = 6) -> DataFrame:
    """Loans as first delivered, labelled by their arrears ``months`` after disbursement."""
    return point_in_time.training_rows(
        staging.read_loans(spark, staging_dir), staging.read_borrowers(spark, staging_dir), staging.read_branches(spark, staging_dir), months
    )


# Portfolio reports over the mart -------------------------------------------------------------


def portfolio_at_risk_by_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per branch: mart rows, outstanding balance, balance in each arrears bucket, the share of balance overdue, and defaults."""
    return portfolio.portfolio_at_risk_by_branch(report_mart(spark, staging_dir))


def par_ratio_balance_basis(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per mart row, the share of the loan's balance that is overdue (1 or 0; NULL without a balance), in place of the mart's always-zero ratio."""
    return portfolio.par_ratio_balance_basis(report_mart(spark, staging_dir))


def cohort_default_rates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Default rate and amount disbursed per monthly disbursement cohort, numbered by the mart's month rank."""
    return portfolio.cohort_default_rates(report_mart(spark, staging_dir))


def product_portfolio_summary(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per loan product: rows, amount disbursed, balance, defaults and mean interest rate."""
    return portfolio.product_portfolio_summary(report_mart(spark, staging_dir))


def segment_default_rates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Default rates per value of gender, marital status, employment status and income bracket."""
    return portfolio.segment_default_rates(report_mart(spark, staging_dir))


def region_branch_rollup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows and balance per branch, with region, country and portfolio subtotals (``level`` 0 to 3)."""
    return portfolio.region_branch_rollup(report_mart(spark, staging_dir))


def top_branches_by_balance(spark: SparkSession, staging_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` branches with the largest outstanding balance, ties at the cut included."""
    return portfolio.top_branches_by_balance(report_mart(spark, staging_dir), k)


def top_overdue_borrowers(spark: SparkSession, staging_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` borrowers owing the most overdue amount, ties at the cut included."""
    return portfolio.largest_overdue(exposure.borrower_totals(*star_schema(spark, staging_dir, strict=False)), k)


def borrower_exposure(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per borrower: rows, balance, worst days past due and share of the whole mart balance."""
    return portfolio.exposure_shares(exposure.borrower_totals(*star_schema(spark, staging_dir, strict=False)))


def product_mix_by_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows per (branch, product) and each product's share of the branch's rows."""
    return portfolio.product_mix_by_branch(report_mart(spark, staging_dir))


def arrears_bucket_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows and balance per disbursement month and arrears bucket."""
    return portfolio.arrears_bucket_by_month(report_mart(spark, staging_dir))


def maturity_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Balance and overdue rows by year of contractual maturity: when the portfolio runs off."""
    return portfolio.maturity_profile(report_mart(spark, staging_dir))


def stratified_audit_sample(spark: SparkSession, staging_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the mart rows of every branch, for file review."""
    return portfolio.stratified_sample(report_mart(spark, staging_dir), fraction, seed)


# Reports over the fact ------------------------------------------------------------------------


def default_flag_mismatch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The source's default flag cross-counted against the warehouse's own default status."""
    return portfolio.default_flag_mismatch(build_loan_fact(spark, staging_dir, strict=False))


def status_arrears_crosstab(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Loan status text cross-counted against arrears bucket, exposing statuses that contradict arrears."""
    return portfolio.status_arrears_crosstab(build_loan_fact(spark, staging_dir, strict=False))


def orphan_loan_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Fact rows the star join drops because their borrower or branch has no dimension row."""
    return quality.orphan_loans(*star_schema(spark, staging_dir, strict=False))


def reconcile_layer_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Loan rows at each layer (staged, fact, matched, mart): losses to blank keys and orphans, gains from repeated keys."""
    fact, customers, branches = star_schema(spark, staging_dir, strict=False)
    mart = warehouse.star_join(fact, customers, branches)
    return quality.layer_counts(staging.read_loans(spark, staging_dir), fact, customers, branches, mart)


# Staged-table quality --------------------------------------------------------------------------


def validate_loan_records(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged loan values a strict build would reject, one row per (row, column), with the reason."""
    return cleaning.validate_loans(staging.read_loans(spark, staging_dir))


def validate_borrower_records(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged birth dates and credit scores a strict build would reject."""
    return cleaning.validate_customers(staging.read_borrowers(spark, staging_dir))


def validate_branch_records(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged branch opening dates a strict build would reject."""
    return cleaning.validate_branches(staging.read_branches(spark, staging_dir))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return union_by_name(frames, allow_missing=False)


def profile_raw_columns(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per staged column: rows, NULLs, blanks, exact distinct values and longest value."""
    return _union_all(
        [quality.profile_columns(staging.read_staged(spark, staging_dir, t), t) for t in staging.STAGED_TABLES]
    )


def duplicate_key_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Normalised loan, borrower and branch keys found on more than one staged row."""
    return _union_all(
        [
            quality.repeated_keys(staging.read_staged(spark, staging_dir, t), t, staging.KEY_COLUMN[t])
            for t in staging.STAGED_TABLES
        ]
    )


def exact_duplicate_rows(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies of each staged table."""
    return _union_all(
        [quality.exact_duplicates(staging.read_staged(spark, staging_dir, t), t) for t in staging.STAGED_TABLES]
    )


# Current state ------------------------------------------------------------------------------


def latest_loan_state(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The newest delivered version of every loan, with the number of rows delivered for it."""
    return current_state.latest_loan_state(staging.read_loans(spark, staging_dir))


def current_borrower_dimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The borrower dimension reduced to one row per key: the newest delivered version."""
    return current_state.current_borrower_dimension(staging.read_borrowers(spark, staging_dir))


def monthly_disbursement_trend(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Loans and amount disbursed per month, each loan counted once, with a running total."""
    return current_state.monthly_disbursement_trend(latest_loan_state(spark, staging_dir))


def credit_score_band_default_rates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Default rate per 50-point credit-score band of the borrowers' current records."""
    return current_state.credit_score_band_default_rates(
        latest_loan_state(spark, staging_dir), current_borrower_dimension(spark, staging_dir)
    )


def borrower_age_band_default_rates(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Default rate per ten-year band of borrower age at ``as_of``."""
    return current_state.borrower_age_band_default_rates(
        latest_loan_state(spark, staging_dir), current_borrower_dimension(spark, staging_dir), as_of
    )


# Approximate statistics and load identity -------------------------------------------------------


def approx_distinct_borrowers_by_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Estimated distinct borrowers (about 1% error) and exact rows per branch of the staged loans."""
    return sketches.distinct_borrowers_by_branch(staging.read_loans(spark, staging_dir))


def approx_balance_quantiles_by_product(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Approximate balance quartiles and 99th percentile per product (rank error 0.0001)."""
    return sketches.balance_quantiles_by_product(staging.read_loans(spark, staging_dir))


def stamp_load_ids(spark: SparkSession, staging_dir: str, load_id: str | None = None) -> DataFrame:
    """Staged loan rows with the identity of this load and a row identifier."""
    return lineage.stamp_load_ids(staging.read_loans(spark, staging_dir), load_id)


def resolve_borrower_entities(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each usable borrower key and the entity (smallest linked key) it belongs to."""
    return entities.resolve_entities(staging.read_borrowers(spark, staging_dir))


def arrears_roll_rates(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Transitions between arrears buckets from each delivered version of a loan to the next."""
    return current_state.arrears_roll_rates(staging.read_loans(spark, staging_dir))


def vintage_default_curve(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """Cumulative default rate by months on book for each yearly disbursement vintage."""
    latest = current_state.latest_loan_state(staging.read_loans(spark, staging_dir), extras=current_state.LATEST_LOAN_EXTRAS)
    return current_state.vintage_default_curve(latest, as_of)


# Delivered versions, exposure and drift ---------------------------------------------------------


def borrower_history_dimension(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every delivered version of a borrower with the period in which it held."""
    return history.borrower_history(staging.read_borrowers(spark, staging_dir))


def loan_correction_log(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Each field of a loan that a later delivery changed, with its old and new value."""
    return history.loan_corrections(staging.read_loans(spark, staging_dir))


def month_end_portfolio_trend(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Loans, balance, balance at risk and defaults as they stood at each month's end."""
    return history.month_end_trend(staging.read_loans(spark, staging_dir))


def collections_worklist(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per branch, every current loan in arrears ranked by amount overdue, with the borrower's name."""
    return exposure.collections_worklist(
        history.current_loans(staging.read_loans(spark, staging_dir)), current_borrower_dimension(spark, staging_dir)
    )


def branch_concentration_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Share of each branch's balance owed by its largest borrower and its ten largest."""
    return exposure.branch_concentration(history.current_loans(staging.read_loans(spark, staging_dir)))


def ml_set_drift_report(spark: SparkSession, staging_dir: str, as_of=None) -> DataFrame:
    """How far each model feature has moved from the training set to the inference set."""
    compared = datasets.split_label(as_of).isin("training", "inference")
    mart = store_rows(report_mart(spark, staging_dir).where(compared), "compared-loans")
    return drift.feature_drift(datasets.training_set(mart, as_of), datasets.inference_set(mart))


def expected_installment_inflow(spark: SparkSession, staging_dir: str, as_of) -> DataFrame:
    """Instalments due in each month after ``as_of`` from the current loans, in all and without loans in default."""
    return cashflow.expected_instalments(history.current_loans(staging.read_loans(spark, staging_dir)), as_of)
