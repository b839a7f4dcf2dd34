"""The star schema: borrower and branch dimensions, the loan fact and the loan-level mart.

Dimensions and fact keep only rows with a usable key and add hashed surrogate keys; nothing is
deduplicated, so a key delivered twice gives two dimension rows and multiplies the loans that
join to it. The mart is the star join with the default label, the at-risk ratio and a gapless
rank of disbursement months.

Plan shape of the mart (one shuffle on ``customer_id``):

* the branch dimension does not grow with the portfolio and is broadcast, after a row-count
  check, so the fact side is filtered by branch before anything moves;
* the borrower join is a shuffle join on ``customer_id``; adaptive execution splits a hot
  borrower's partition (skew join) instead of sending it to one task, and without it hot
  borrowers (1% of the loans or more) are salted over 16 tasks;
* the month rank is computed over the *distinct months* of the joined rows (at most
  10,000 years x 12 months + 1, since dates are guarded to four-digit years), ranked in one
  small window and broadcast back with a null-safe join, instead of a global window that would
  move every loan to a single task. The joined rows are stored first, so they are made once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import (
    arrears_buckets,
    default_status,
    gender_label,
    is_blank,
    par_ratio,
    surrogate_key,
    year_month,
)
from loanstar.operators.relational import skew_safe_join
from loanstar.session import store_rows

# Largest branch dimension that is broadcast to the fact side; beyond it the join shuffles.
BRANCH_BROADCAST_ROWS = 100_000


CUSTOMER_DIMENSION_COLUMNS = (
    "sur_customer_id", "customer_id", "customer_name", "gender", "dob", "marital_status",
    "employment_status", "income_bracket", "region", "credit_score",
)
BRANCH_DIMENSION_COLUMNS = (
    "branch_id_sur", "branch_id", "branch_name", "region", "country", "manager_name",
    "opened_date", "branch_type",
)
FACT_COLUMNS = (
    "sur_loan_id", "sur_customer_id", "sur_branch_id", "loan_id", "customer_id", "branch_id",
    "loan_product", "disbursement_date", "maturity_date", "loan_amount", "interest_rate",
    "installment_amount", "outstanding_balance", "loan_status", "days_late", "par_0", "par_30",
    "par_60", "par_90", "amount_overdue", "delinquency_start_date", "default_flag",
)
MART_COLUMNS = (
    "fact_customer_id", "dim_customer_id", "fact_branch_id", "dim_branch_id", "loan_id",
    "customer_name", "gender", "marital_status", "employment_status", "income_bracket",
    "branch_name", "region", "country", "manager_name", "branch_type", "loan_product",
    "disbursement_date", "maturity_date", "disbursed_amt", "outstanding_bal", "interest_rate",
    "loan_status", "days_late", "par_0", "par_30", "par_60", "par_90", "amount_overdue",
    "delinquency_start_date", "default_status", "portfolio_at_risk_ratio", "disbursement_year",
    "disbursement_month", "disbursement_month_rank",
)


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL, empty or only spaces."""
    return df.where(~is_blank(F.col(key)))


def dim_customers(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Borrower dimension over cleaned borrowers: usable keys, MD5 surrogate key, three genders."""
    return drop_blank_keys(clean, "customer_id").select(
        surrogate_key(F.col("customer_id")).alias("sur_customer_id"),
        "customer_id",
        "customer_name",
        gender_label(F.col("gender")).alias("gender"),
        "dob",
        "marital_status",
        "employment_status",
        "income_bracket",
        "region",
        "credit_score",
        *keep,
    )


def dim_branches(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Branch dimension over cleaned branches: usable keys and an MD5 surrogate key."""
    return drop_blank_keys(clean, "branch_id").select(
        surrogate_key(F.col("branch_id")).alias("branch_id_sur"),
        "branch_id",
        "branch_name",
        "region",
        "country",
        "manager_name",
        "opened_date",
        "branch_type",
        *keep,
    )


def fact_loans(clean: DataFrame) -> DataFrame:
    """Loan fact over cleaned loans: usable loan keys, three surrogate keys and arrears buckets.

    Loans with an unknown or NULL borrower or branch stay; they only drop out of the mart.
    """
    days = F.col("days_past_due")
    return drop_blank_keys(clean, "loan_id").select(
        surrogate_key(F.col("loan_id")).alias("sur_loan_id"),
        surrogate_key(F.col("customer_id")).alias("sur_customer_id"),
        surrogate_key(F.col("branch_id")).alias("sur_branch_id"),
        "loan_id",
        "customer_id",
        "branch_id",
        "loan_product",
        "disbursement_date",
        "maturity_date",
        "loan_amount",
        "interest_rate",
        "installment_amount",
        "outstanding_balance",
        "loan_status",
        days.alias("days_late"),
        *arrears_buckets(days),
        "amount_overdue",
        "delinquency_start_date",
        "default_flag",
    )


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, stopping after ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_branches(fact: DataFrame, branches: DataFrame, max_broadcast_rows: int = BRANCH_BROADCAST_ROWS) -> DataFrame:
    """Inner join of fact rows to branch rows on ``branch_id``; broadcast when the branches are few."""
    side = branches.select(
        F.col("branch_id").alias("dim_branch_id"), "branch_name", "region", "country", "manager_name", "branch_type"
    )
    if fits_broadcast(side, max_broadcast_rows):
        side = F.broadcast(side)
    return fact.join(side, fact["branch_id"] == side["dim_branch_id"], "inner")


def join_customers(fact: DataFrame, customers: DataFrame, salt_hot_keys: bool | None = None) -> DataFrame:
    """Inner join of fact rows to borrower rows on ``customer_id`` (a shuffle join on the key).

    A borrower holding a large share of the loans would put them all in one task. Adaptive
    execution splits such partitions at run time; when the session has it switched off (or
    ``salt_hot_keys`` asks for it), hot borrowers are salted explicitly instead.
    """
    side = customers.select(
        F.col("customer_id").alias("dim_customer_id"),
        "customer_name",
        "gender",
        "marital_status",
        "employment_status",
        "income_bracket",
    )
    return skew_safe_join(fact, side, "customer_id", "dim_customer_id", "inner", salt_hot_keys)


def rank_distinct_months(rows: DataFrame) -> DataFrame:
    """The disbursement months of ``rows`` with a dense rank, ascending from 1 with a NULL month last."""
    return rank_months(rows.select("disbursement_year", "disbursement_month").distinct())


def rank_months(months: DataFrame) -> DataFrame:
    """Number rows that each stand for a month: at most 120,001, so one task orders them."""
    order = Window.orderBy(F.col("disbursement_year").asc_nulls_last(), F.col("disbursement_month").asc_nulls_last())
    return months.withColumn("disbursement_month_rank", F.dense_rank().over(order).cast("bigint"))


def join_month_rank(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Add each row's month rank; ``months`` is bounded by the calendar and broadcast."""
    ranks = months.select(
        F.col("disbursement_year").alias("_year"), F.col("disbursement_month").alias("_month"), "disbursement_month_rank"
    )
    same_month = rows["disbursement_year"].eqNullSafe(ranks["_year"]) & rows["disbursement_month"].eqNullSafe(ranks["_month"])
    return rows.join(F.broadcast(ranks), same_month).drop("_year", "_month")


def star_join(fact: DataFrame, customers: DataFrame, branches: DataFrame, salt_hot_keys: bool | None = None) -> DataFrame:
    """The mart's rows and measures before the month rank: fact x borrower x branch."""
    joined = join_customers(join_branches(fact, branches), customers, salt_hot_keys)
    year, month = year_month(F.col("disbursement_date"))
    return joined.select(
        F.col("customer_id").alias("fact_customer_id"),
        "dim_customer_id",
        F.col("branch_id").alias("fact_branch_id"),
        "dim_branch_id",
        "loan_id", "customer_name", "gender", "marital_status", "employment_status", "income_bracket",
        "branch_name", "region", "country", "manager_name", "branch_type", "loan_product",
        "disbursement_date", "maturity_date", F.col("loan_amount").alias("disbursed_amt"),
        F.col("outstanding_balance").alias("outstanding_bal"), "interest_rate",
        "loan_status", "days_late", "par_0", "par_30", "par_60", "par_90", "amount_overdue",
        "delinquency_start_date",
        default_status(F.col("days_late")).alias("default_status"),
        par_ratio(F.col("par_30"), F.col("par_60"), F.col("par_90"), F.col("outstanding_balance")).alias(
            "portfolio_at_risk_ratio"
        ),
        year.alias("disbursement_year"),
        month.alias("disbursement_month"),
    )


def loan_mart(fact: DataFrame, customers: DataFrame, branches: DataFrame, salt_hot_keys: bool | None = None) -> DataFrame:
    """The loan-level mart: one row per (fact row, matching borrower row, matching branch row).

    The joined rows are stored in the work folder, because their months are needed before any row
    can be numbered; so the tables are joined once.
    """
    joined = store_rows(star_join(fact, customers, branches, salt_hot_keys), "joined-loans")
    return join_month_rank(joined, rank_distinct_months(joined)).select(*MART_COLUMNS)


def matched_fact_rows(fact: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Fact rows with at least one borrower and one branch match (semi-joins; no row multiplication)."""
    customer_keys = customers.select(F.col("customer_id").alias("_ck"))
    branch_keys = branches.select(F.col("branch_id").alias("_bk"))
    if fits_broadcast(branch_keys, BRANCH_BROADCAST_ROWS):
        branch_keys = F.broadcast(branch_keys)
    with_branch = fact.join(branch_keys, fact["branch_id"] == branch_keys["_bk"], "left_semi")
    return skew_safe_join(with_branch, customer_keys, "customer_id", "_ck", "left_semi")


def key_match_flags(fact: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Fact rows with two flags telling whether any borrower / branch row shares their key.

    Distinct dimension keys are joined on (left outer), so flags never multiply fact rows. Adaptive
    execution does not split a join whose other side is an aggregate, so hot borrowers are salted.
    """
    customer_keys = customers.select(F.col("customer_id").alias("_ck")).distinct().withColumn("_has_customer", F.lit(True))
    branch_keys = branches.select(F.col("branch_id").alias("_bk")).distinct().withColumn("_has_branch", F.lit(True))
    if fits_broadcast(branch_keys, BRANCH_BROADCAST_ROWS):
        branch_keys = F.broadcast(branch_keys)
    with_branch = fact.join(branch_keys, fact["branch_id"] == branch_keys["_bk"], "left")
    flagged = skew_safe_join(with_branch, customer_keys, "customer_id", "_ck", "left", salt_hot_keys=True)
    return flagged.select(
        *fact.columns,
        F.coalesce(F.col("_has_customer"), F.lit(False)).alias("has_customer"),
        F.coalesce(F.col("_has_branch"), F.lit(False)).alias("has_branch"),
    )
