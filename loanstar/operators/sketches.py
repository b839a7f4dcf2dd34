"""Approximate statistics with bounded error: distinct borrowers and balance quantiles.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile summary):
each partition builds a small sketch, sketches are merged after the shuffle, so memory per group
stays fixed however many loans a branch or product holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators import cleaning

# Relative standard deviation asked of the distinct-count sketch (errors beyond 5% are rare).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.50, 0.75, 0.99)


def distinct_borrowers_by_branch(raw_loans: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per cleaned branch key: estimated distinct borrowers and the exact number of loan rows."""
    clean = cleaning.clean_loans(raw_loans, strict=False).select("branch_id", "customer_id")
    usable_customer = F.when(F.col("customer_id") != "", F.col("customer_id"))
    return (
        clean.where(F.col("branch_id").isNotNull() & (F.col("branch_id") != ""))
        .groupBy("branch_id")
        .agg(
            F.approx_count_distinct(usable_customer, rsd).cast("bigint").alias("borrowers"),
            F.count(F.lit(1)).alias("loan_rows"),
        )
    )


def balance_quantiles_by_product(raw_loans: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cleaned loan product: exact balance count and approximate quartiles and 99th percentile."""
    clean = cleaning.clean_loans(raw_loans, strict=False).select(
        "loan_product", F.col("outstanding_balance").cast("double").alias("balance")
    )
    grouped = (
        clean.where(F.col("balance").isNotNull())
        .groupBy("loan_product")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.percentile_approx("balance", list(QUANTILES), accuracy).alias("q"),
        )
    )
    return grouped.select(
        "loan_product", "loans", *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))]
    )
