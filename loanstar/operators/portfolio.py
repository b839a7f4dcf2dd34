"""Portfolio reports over the loan mart and the loan fact.

All are grouped aggregates: Spark aggregates each partition first (map-side partial
aggregation) and shuffles only one partial row per group and partition, so a hot branch or
product costs no more than a cold one. Counts include copies and rows multiplied by repeated
dimension keys; sums ignore NULL values and are NULL only when every value is NULL, unless a
report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import arrears_bucket_name, balance_at_risk_ratio, default_status, round_decimal, safe_divide
from loanstar.operators.topk import top_k_with_ties
from loanstar.operators.warehouse import rank_months

BUCKETS = ("par_0", "par_30", "par_60", "par_90")
SEGMENTS = ("gender", "marital_status", "employment_status", "income_bracket")


def _rows() -> Column:
    return F.count(F.lit(1))


def _defaults() -> Column:
    return F.count(F.when(F.col("default_status") == 1, True))


def _sum_or_zero(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(22,2)")


def _rate(numerator: str, denominator: str) -> Column:
    return (F.col(numerator) / F.col(denominator)).cast("double")


def portfolio_at_risk_by_branch(mart: DataFrame) -> DataFrame:
    """Per branch: rows, balance, balance in each arrears bucket, overdue share and defaults."""
    bal = F.col("outstanding_bal")
    grouped = mart.groupBy(F.col("dim_branch_id").alias("branch_id")).agg(
        _rows().alias("loan_rows"),
        F.sum(bal).alias("outstanding"),
        *[_sum_or_zero(F.when(F.col(b).isNotNull(), bal)).alias(f"bal_{b}") for b in BUCKETS],
        _defaults().alias("default_loans"),
    )
    at_risk = F.col("bal_par_30") + F.col("bal_par_60") + F.col("bal_par_90")
    return grouped.select(
        "branch_id",
        "loan_rows",
        "outstanding",
        *[f"bal_{b}" for b in BUCKETS],
        round_decimal(safe_divide(at_risk, F.col("outstanding"))).alias("at_risk_ratio"),
        "default_loans",
    )


def par_ratio_balance_basis(mart: DataFrame) -> DataFrame:
    """Per mart row, the share of the balance that is overdue (1 or 0; NULL without a balance)."""
    return mart.select(
        "loan_id",
        "fact_customer_id",
        "dim_branch_id",
        "disbursement_date",
        "outstanding_bal",
        "days_late",
        balance_at_risk_ratio(F.col("days_late"), F.col("outstanding_bal")).alias("portfolio_at_risk_ratio"),
    )


def cohort_default_rates(mart: DataFrame) -> DataFrame:
    """Default rate per monthly disbursement cohort, numbered by the mart's month rank.

    The months are numbered after the loans are counted, so the mart's rows need no rank of their own.
    """
    cohorts = mart.groupBy("disbursement_year", "disbursement_month").agg(
        _rows().alias("loan_rows"),
        _defaults().alias("default_loans"),
        F.sum("disbursed_amt").alias("disbursed"),
    )
    return rank_months(cohorts).select(
        "disbursement_month_rank",
        "disbursement_year",
        "disbursement_month",
        "loan_rows",
        "default_loans",
        _rate("default_loans", "loan_rows").alias("default_rate"),
        "disbursed",
    )


def product_portfolio_summary(mart: DataFrame) -> DataFrame:
    """Per loan product: rows, disbursed, balance, defaults and mean interest rate."""
    return mart.groupBy("loan_product").agg(
        _rows().alias("loan_rows"),
        F.sum("disbursed_amt").alias("disbursed"),
        F.sum("outstanding_bal").alias("outstanding"),
        _defaults().alias("default_loans"),
        F.avg(F.col("interest_rate").cast("double")).alias("mean_rate"),
    )


def segment_default_rates(mart: DataFrame, segments: tuple[str, ...] = SEGMENTS) -> DataFrame:
    """Default rates per value of each borrower attribute, in one pass over the mart.

    Each row is expanded into one (dimension, value) entry per attribute and the entries are
    aggregated together, so the mart is scanned once, not once per attribute.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("value")) for s in segments])
    )
    exploded = mart.select(entries.alias("e"), "default_status").select("e.dimension", "e.value", "default_status")
    return exploded.groupBy("dimension", "value").agg(
        _rows().alias("loan_rows"), _defaults().alias("default_loans")
    ).select("dimension", "value", "loan_rows", "default_loans", _rate("default_loans", "loan_rows").alias("default_rate"))


def region_branch_rollup(mart: DataFrame) -> DataFrame:
    """Rows and balance rolled up branch -> region -> country -> portfolio, with a level column."""
    rolled = mart.rollup("country", "region", "branch_name").agg(
        (F.grouping("country") + F.grouping("region") + F.grouping("branch_name")).cast("int").alias("level"),
        _rows().alias("loan_rows"),
        F.sum("outstanding_bal").alias("outstanding"),
    )
    return rolled.select("level", "country", "region", "branch_name", "loan_rows", "outstanding")


def top_branches_by_balance(mart: DataFrame, k: int = 10) -> DataFrame:
    """Branches with the largest outstanding balance, ties at the cut included."""
    per_branch = mart.groupBy(F.col("dim_branch_id").alias("branch_id")).agg(
        F.sum("outstanding_bal").alias("outstanding")
    )
    return top_k_with_ties(per_branch, "outstanding", k).select("rank", "branch_id", "outstanding")


def borrower_totals(mart: DataFrame) -> DataFrame:
    """Per borrower of the mart: rows, balance, amount overdue and worst arrears."""
    return mart.groupBy(F.col("dim_customer_id").alias("customer_id")).agg(
        _rows().alias("loan_rows"),
        _sum_or_zero(F.col("outstanding_bal")).alias("outstanding"),
        _sum_or_zero(F.col("amount_overdue")).alias("overdue"),
        F.max("days_late").alias("max_days_late"),
    )


def top_overdue_borrowers(mart: DataFrame, k: int = 100) -> DataFrame:
    """Borrowers owing the most overdue amount across their mart rows, ties at the cut included."""
    return largest_overdue(borrower_totals(mart), k)


def largest_overdue(totals: DataFrame, k: int = 100) -> DataFrame:
    """The borrowers whose overdue total ranks within the ``k`` largest."""
    return top_k_with_ties(totals.select("customer_id", "overdue", "loan_rows"), "overdue", k).select("rank", "customer_id", "overdue", "loan_rows")


def borrower_exposure(mart: DataFrame) -> DataFrame:
    """Per borrower: rows, balance, worst arrears and share of the whole mart balance."""
    return exposure_shares(borrower_totals(mart))


def exposure_shares(totals: DataFrame) -> DataFrame:
    """Each borrower's balance as a share of all balances (NULL when they add up to nothing)."""
    whole = totals.agg(F.sum("outstanding").cast("double")).scalar()
    share = F.col("outstanding").cast("double") / F.nullif(whole, F.lit(0.0))
    return totals.select("customer_id", "loan_rows", "outstanding", "max_days_late", share.alias("portfolio_share"))


def product_mix_by_branch(mart: DataFrame) -> DataFrame:
    """Rows per (branch, product) and each product's share of the branch's rows.

    The share's denominator is a window over the aggregated rows of one branch (one row per
    product), not over loans.
    """
    grouped = mart.groupBy(F.col("dim_branch_id").alias("branch_id"), "loan_product").agg(_rows().alias("loan_rows"))
    per_branch = Window.partitionBy("branch_id")
    return grouped.select(
        "branch_id",
        "loan_product",
        "loan_rows",
        (F.col("loan_rows") / F.sum("loan_rows").over(per_branch)).cast("double").alias("share"),
    )


def arrears_bucket_by_month(mart: DataFrame) -> DataFrame:
    """Rows and balance per (disbursement year, month, arrears bucket)."""
    return mart.groupBy(
        "disbursement_year", "disbursement_month", arrears_bucket_name(F.col("days_late")).alias("bucket")
    ).agg(_rows().alias("loan_rows"), _sum_or_zero(F.col("outstanding_bal")).alias("balance"))


def maturity_profile(mart: DataFrame) -> DataFrame:
    """Balance by year of contractual maturity, with overdue rows."""
    return mart.groupBy(F.year("maturity_date").cast("int").alias("year")).agg(
        _rows().alias("loan_rows"),
        _sum_or_zero(F.col("outstanding_bal")).alias("outstanding"),
        F.count(F.when(F.col("days_late") >= 1, True)).alias("overdue_rows"),
    )


def default_flag_mismatch(fact: DataFrame) -> DataFrame:
    """Cross-count of the source's default flag against the warehouse's default status."""
    return fact.groupBy("default_flag", default_status(F.col("days_late")).alias("default_status")).agg(
        _rows().alias("loan_rows"), F.sum("outstanding_balance").alias("balance")
    )


def status_arrears_crosstab(fact: DataFrame) -> DataFrame:
    """Cross-count of loan status text against arrears bucket."""
    return fact.groupBy("loan_status", arrears_bucket_name(F.col("days_late")).alias("bucket")).agg(
        _rows().alias("loan_rows")
    )


def stratified_sample(mart: DataFrame, fraction: float = 0.01, seed: int = 17, stratum: str = "dim_branch_id") -> DataFrame:
    """About ``fraction`` of the rows of every stratum, reproducibly for a seed.

    Rows are drawn by a seeded hash of the columns returned, so the sample does not depend on
    partitioning or arrival order. Equal rows are counted and numbered, and each number has a draw
    of its own, so copies are chosen independently.
    """
    columns = ["loan_id", "dim_customer_id", stratum, "disbursement_date", "outstanding_bal", "days_late", "default_status"]
    copies = mart.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return numbered.where(draw < F.lit(fraction)).select(*columns)


def portfolio_pack(mart: DataFrame) -> DataFrame:
    """Rows, balance and defaults of the mart by branch, by product and by disbursement month, in one pass."""
    groups = {
        "branch": F.col("dim_branch_id"),
        "product": F.col("loan_product"),
        "cohort": F.date_format("disbursement_date", "yyyy-MM"),
    }
    cells = F.array(*[F.struct(F.lit(name).alias("report"), value.alias("group_value")) for name, value in groups.items()])
    return mart.select("outstanding_bal", "default_status", F.explode(cells).alias("_cell")).groupBy("_cell").agg(
        _rows().alias("loan_rows"),
        _sum_or_zero(F.col("outstanding_bal")).alias("outstanding"),
        F.count(F.when(F.col("default_status") == 1, True)).alias("default_loans"),
    ).select("_cell.*", "loan_rows", "outstanding", "default_loans")
