"""Time-sliced model datasets cut from the loan mart.

* training: loans disbursed 2022-01-01 .. 2024-12-31 that are at least six months old;
* testing: loans disbursed 2025-01-01 .. 2025-10-01 that are at least six months old;
* inference: loans disbursed 2025-11-01 .. 2025-11-30 that are not in default, without label
  and arrears columns.

"Six months old" means disbursed on or before ``as_of`` minus six calendar months (the day
clamped to the month's end). ``as_of`` is resolved once per run; ``None`` means the run date.
All filters are plain predicates, so a mart stored partitioned by ``disbursement_year`` is
pruned to the years a slice needs (see :func:`year_bounds`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.functions import as_date, observation_cutoff

# Columns of the labelled sets, in order, and of the inference set.
LABELLED_COLUMNS = (
    "fact_customer_id", "dim_customer_id", "fact_branch_id", "dim_branch_id", "loan_id",
    "loan_product", "disbursement_date", "disbursed_amt", "outstanding_bal", "interest_rate",
    "gender", "marital_status", "employment_status", "income_bracket", "region", "branch_type",
    "days_late", "par_0", "par_30", "par_60", "par_90", "target_default", "disbursement_month",
    "disbursement_year",
)
# Columns that define the label: a model that sees them reads its own target.
LEAKY_COLUMNS = ("days_late", "par_0", "par_30", "par_60", "par_90")
INFERENCE_COLUMNS = tuple(
    c for c in LABELLED_COLUMNS if c not in LEAKY_COLUMNS and c != "target_default"
)


@dataclass(frozen=True)
class DateWindow:
    """A disbursement-date window, both ends included, with an optional minimum age in months."""

    start: str
    end: str
    min_age_months: int | None = None


TRAINING = DateWindow("2022-01-01", "2024-12-31", 6)
TESTING = DateWindow("2025-01-01", "2025-10-01", 6)
INFERENCE = DateWindow("2025-11-01", "2025-11-30", None)


def date_window(df: DataFrame, col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``col`` lies in [start, end]; NULL dates drop out."""
    return df.where(F.col(col).between(as_date(start), as_date(end)))


def year_bounds(col: str, start: str | dt.date, end: str | dt.date) -> Column:
    """A redundant year predicate that lets a year-partitioned mart skip whole partitions."""
    return F.col(col).between(int(str(start)[:4]), int(str(end)[:4]))


def seasoned_only(df: DataFrame, col: str, months: int, as_of: str | dt.date | Column | None) -> DataFrame:
    """Rows disbursed on or before ``as_of`` minus ``months`` calendar months."""
    return df.where(F.col(col) <= observation_cutoff(as_of, months))


def performing_only(df: DataFrame) -> DataFrame:
    """Rows not in default."""
    return df.where(F.col("default_status") == 0)


def in_window(mart: DataFrame, window: DateWindow, as_of) -> DataFrame:
    """Mart rows disbursed in ``window`` (and old enough at ``as_of`` when the window asks)."""
    rows = date_window(mart, "disbursement_date", window.start, window.end).where(
        year_bounds("disbursement_year", window.start, window.end)
    )
    if window.min_age_months is not None:
        rows = seasoned_only(rows, "disbursement_date", window.min_age_months, as_of)
    return rows


def labelled_set(mart: DataFrame, window: DateWindow, as_of=None, drop_leaky: bool = False) -> DataFrame:
    """Mart rows in ``window`` with ``target_default``; optionally without the label-defining columns."""
    rows = in_window(mart, window, as_of).withColumn("target_default", F.col("default_status"))
    cols = [c for c in LABELLED_COLUMNS if not (drop_leaky and c in LEAKY_COLUMNS)]
    return rows.select(*cols)


def training_set(mart: DataFrame, as_of=None, window: DateWindow = TRAINING, drop_leaky: bool = False) -> DataFrame:
    """Labelled rows disbursed 2022-01-01 .. 2024-12-31 and at least six months old at ``as_of``."""
    return labelled_set(mart, window, as_of, drop_leaky)


def testing_set(mart: DataFrame, as_of=None, window: DateWindow = TESTING, drop_leaky: bool = False) -> DataFrame:
    """Labelled hold-out rows disbursed 2025-01-01 .. 2025-10-01 and at least six months old."""
    return labelled_set(mart, window, as_of, drop_leaky)


def inference_set(mart: DataFrame, window: DateWindow = INFERENCE) -> DataFrame:
    """Performing mart loans in the inference window; no label, no arrears columns, no age test."""
    return performing_only(in_window(mart, window, None)).select(*INFERENCE_COLUMNS)


def split_label(as_of=None, training: DateWindow = TRAINING, testing: DateWindow = TESTING, inference: DateWindow = INFERENCE) -> Column:
    """Which dataset a mart row falls in: training, testing, inference or none."""
    date = F.col("disbursement_date")

    def member(window: DateWindow) -> Column:
        cond = date.between(as_date(window.start), as_date(window.end))
        if window.min_age_months is not None:
            cond = cond & (date <= observation_cutoff(as_of, window.min_age_months))
        return cond

    return (
        F.when(member(training), F.lit("training"))
        .when(member(testing), F.lit("testing"))
        .when(member(inference) & (F.col("default_status") == 0), F.lit("inference"))
        .otherwise(F.lit("none"))
    )


SPLITS = ("training", "testing", "inference", "none")


def split_counts(mart: DataFrame, as_of=None) -> DataFrame:
    """Rows and defaults per split, one row for each of the four splits even when empty.

    The four split names are a fixed literal table, outer-joined to the aggregate.
    """
    counts = (
        mart.select(split_label(as_of).alias("split"), "default_status")
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("default_status").alias("default_count"))
    )
    spark = mart.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(counts, "split", "left").select(
        "split",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("default_count", F.lit(0)).cast("bigint").alias("default_count"),
    )
