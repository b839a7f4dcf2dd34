"""Training rows free of hindsight: features as first known, labels as they stood some months later.

The mart shows each loan as it stands now, arrears included. A model that scores new loans never sees
that: it knows what the first delivery said. Here every feature is taken from the tables as they were
when a loan first arrived, so later corrections change neither features nor labels of past loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import utc_date
from loanstar.operators import history

DEFAULT_DAYS = 60


def observed_loans(raw_loans: DataFrame, months: int) -> DataFrame:
    """Each loan as first delivered, with ``target_default`` at the end of ``label_date``.

    ``label_date`` is ``months`` after the disbursement. Loans first delivered after it, loans whose
    ``label_date`` isn't over at the last load, and loans without a disbursement date have no row. Rows
    without a load time are left out, as nobody can tell when they were known.
    """
    last_load = raw_loans.agg(utc_date(F.max("loaded_at"))).first()[0]
    in_order = Window.partitionBy("loan_id").orderBy("loaded_at")
    features = ("customer_id", "branch_id", "loan_product", "disbursement_date", "loan_amount", "outstanding_balance", "interest_rate")
    first = F.first(F.struct(F.col("loaded_at").alias("observed_at"), *features)).over(in_order)
    versions = history.loan_versions(raw_loans.where("loaded_at IS NOT NULL"))
    seen = versions.select("loan_id", "loaded_at", "days_past_due", first.alias("first"))
    label_date = F.add_months("first.disbursement_date", months)
    known = seen.withColumn("label_date", label_date).where((F.col("label_date") < F.lit(last_load)) & (utc_date(F.col("loaded_at")) <= F.col("label_date")))
    labelled = known.groupBy("loan_id").agg(
        F.first("first").alias("first"), F.first("label_date").alias("label_date"), F.max_by("days_past_due", "loaded_at").alias("days")
    )
    return labelled.select("loan_id", "label_date", "first.*", F.when(F.col("days") >= DEFAULT_DAYS, 1).otherwise(0).alias("target_default"))


def join_valid(rows: DataFrame, versions: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that held at ``observed_at``; NULL if there was none."""
    side = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", *columns)
    held = (F.col("valid_from") <= F.col("observed_at")) & (F.col("valid_to").isNull() | (F.col("observed_at") < F.col("valid_to")))
    return rows.join(side, (rows[key] == side["_key"]) & held, "left").drop("_key", "valid_from", "valid_to")


def training_rows(raw_loans: DataFrame, raw_borrowers: DataFrame, raw_branches: DataFrame, months: int = 6) -> DataFrame:
    """One labelled row per loan with loan, borrower and branch features as of its first delivery."""
    borrowers = history.borrower_history(raw_borrowers.where("loaded_at IS NOT NULL"))
    branches = history.branch_versions(raw_branches.where("loaded_at IS NOT NULL"))
    with_borrower = join_valid(observed_loans(raw_loans, months), borrowers, "customer_id", ("gender", "marital_status", "employment_status", "income_bracket"))
    return join_valid(with_borrower, branches, "branch_id", ("region", "branch_type")).select(
        "loan_id", "observed_at", "label_date", "customer_id", "branch_id", "loan_product", "disbursement_date",
        F.col("loan_amount").alias("disbursed_amt"), F.col("outstanding_balance").alias("outstanding_bal"), "interest_rate",
        "gender", "marital_status", "employment_status", "income_bracket", "region", "branch_type", "target_default",
    )
