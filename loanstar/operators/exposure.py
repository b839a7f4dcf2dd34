"""Who owes what now: the collection officers' worklist and each branch's largest borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.operators.ranking import rank_in_group
from loanstar.operators.relational import skew_safe_join
from loanstar.operators.warehouse import join_branches


def _named_branch(loans: DataFrame) -> DataFrame:
    """Loans whose empty branch is NULL, so that loans without a branch form one group."""
    return loans.withColumn("branch_id", F.nullif("branch_id", F.lit("")))


def collections_worklist(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Current loans in arrears, ranked within their branch by amount overdue, with the borrower's name."""
    columns = ["loan_id", "customer_id", "days_past_due", "amount_overdue", "outstanding_balance"]
    late = _named_branch(loans).where(F.col("days_past_due") >= 1).select("branch_id", *columns)
    names = borrowers.select(F.col("customer_id").alias("_borrower"), "customer_name")
    named = skew_safe_join(rank_in_group(late, "branch_id", "amount_overdue"), names, "customer_id", "_borrower", "left")
    return named.select("branch_id", "rank", "loan_id", "customer_id", "customer_name", *columns[2:])


def branch_concentration(loans: DataFrame, largest: int = 10) -> DataFrame:
    """Per branch, the share of its balance owed by its largest borrower and by its ``largest`` ones.

    Balances are summed for each borrower first. Spark keeps only the top rows of each partition
    before it ranks a branch's borrowers, so a large branch is never sorted whole in one task.
    """
    borrower = F.nullif("customer_id", F.lit("")).alias("customer_id")
    balances = (
        _named_branch(loans)
        .groupBy("branch_id", borrower)
        .agg(F.coalesce(F.sum("outstanding_balance"), F.lit(0)).cast("decimal(22,2)").alias("balance"))
    )
    branches = balances.groupBy("branch_id").agg(
        F.sum("balance").cast("decimal(22,2)").alias("outstanding"), F.count("customer_id").alias("borrowers")
    )
    by_size = Window.partitionBy("branch_id").orderBy(F.desc("balance"), "customer_id")
    top = balances.where("customer_id IS NOT NULL").withColumn("_place", F.row_number().over(by_size)).where(F.col("_place") <= largest)
    tops = top.groupBy(F.col("branch_id").alias("_branch")).agg(
        F.max(F.when(F.col("_place") == 1, F.col("customer_id"))).alias("largest_borrower"),
        F.sum(F.when(F.col("_place") == 1, F.col("balance"))).alias("_first"),
        F.sum("balance").alias("_top"),
    )

    def share(part: str):
        return F.when(F.col("outstanding") > 0, F.coalesce(F.col(part), F.lit(0)).cast("double") / F.col("outstanding").cast("double"))

    return branches.join(tops, F.col("branch_id").eqNullSafe(F.col("_branch")), "left").select(
        "branch_id", "outstanding", "borrowers", "largest_borrower", share("_first").alias("top_1_share"), share("_top").alias(f"top_{largest}_share")
    )


def borrower_totals(fact: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Per borrower: rows, balance, amount overdue and worst arrears of the mart's rows, without building the mart.

    Loans are summed for each borrower before they meet the borrower rows, so a borrower with many
    loans reaches the join as one row. A borrower key delivered n times counts each loan n times, as in
    the mart.
    """
    owed = join_branches(fact, branches).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_loans"),
        F.sum("outstanding_balance").alias("_balance"),
        F.sum("amount_overdue").alias("_overdue"),
        F.max("days_late").alias("max_days_late"),
    )
    copies = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_copies"))

    def counted(amount: str):
        return F.coalesce(F.col(amount) * F.col("_copies"), F.lit(0)).cast("decimal(22,2)")

    return owed.join(copies, "customer_id").select(
        "customer_id",
        (F.col("_loans") * F.col("_copies")).alias("loan_rows"),
        counted("_balance").alias("outstanding"),
        counted("_overdue").alias("overdue"),
        "max_days_late",
    )
