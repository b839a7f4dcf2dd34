"""Current state per key: the latest delivered version of each loan and each borrower.

Loans are re-delivered in later files with corrections; borrowers are re-delivered with a key
written differently. The current version of a key is its row with the latest ``loaded_at``,
then the ``filename`` that sorts last; rows still tied are exact copies, and the rest of the row
breaks the tie so the choice is deterministic.

The choice is a grouped ``max`` over a struct whose leading fields are the ordering keys:
Spark aggregates each partition first, so a key delivered thousands of times is reduced before
the shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import age_in_years, as_date
from loanstar.operators import cleaning, warehouse

LATEST_LOAN_COLUMNS = (
    "loan_id", "customer_id", "branch_id", "disbursement_date", "loan_amount", "outstanding_balance",
    "days_past_due", "default_flag", "loaded_at",
)
# Extra fields kept with each loan's newest version for reports beyond the current-state table.
LATEST_LOAN_EXTRAS = ("delinquency_start_date",)
VERSION_ORDER = ("loaded_at", "filename")


def latest_by_key(
    df: DataFrame, key: str, payload: tuple[str, ...], count_col: str | None = None, weight_col: str | None = None
) -> DataFrame:
    """One row per ``key``: the payload of its newest version, plus the number of its rows.

    With ``weight_col`` each row counts as that many rows (rows that are themselves counts, as
    when merging a stored state with new rows).
    """
    newest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in payload if c not in VERSION_ORDER]))
    aggs = [newest.alias("_newest")]
    if count_col:
        count = F.sum(weight_col) if weight_col else F.count(F.lit(1))
        aggs.append(count.cast("bigint").alias(count_col))
    grouped = df.groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_newest.{c}").alias(c) for c in payload if c != key]
    if count_col:
        out.append(F.col(count_col))
    return grouped.select(*out)


def cleaned_loan_versions(raw_loans: DataFrame) -> DataFrame:
    """Cleaned loan rows (lenient) with a usable key, keeping when and from which file they came."""
    clean = cleaning.clean_loans(raw_loans, strict=False, keep=("filename", "loaded_at"))
    return warehouse.drop_blank_keys(clean, "loan_id")


def latest_loan_state(raw_loans: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of every loan, with ``source_rows`` counting all its rows.

    ``extras`` carries more cleaned columns of the newest version; they rank after the
    current-state columns, so they never change which version is chosen.
    """
    versions = cleaned_loan_versions(raw_loans)
    payload = tuple(c for c in LATEST_LOAN_COLUMNS) + ("filename",) + extras
    latest = latest_by_key(versions, "loan_id", payload, count_col="source_rows")
    return latest.select(*LATEST_LOAN_COLUMNS, *extras, F.col("source_rows").cast("bigint"))


def current_borrower_dimension(raw_borrowers: DataFrame) -> DataFrame:
    """The borrower dimension with one row per key: the newest version of each borrower."""
    clean = cleaning.clean_customers(raw_borrowers, strict=False, keep=("filename", "loaded_at"))
    dim = warehouse.dim_customers(clean, keep=("filename", "loaded_at"))
    payload = warehouse.CUSTOMER_DIMENSION_COLUMNS + ("loaded_at", "filename")
    latest = latest_by_key(dim, "customer_id", payload)
    return latest.select(*warehouse.CUSTOMER_DIMENSION_COLUMNS, "loaded_at")


def monthly_disbursement_trend(latest_loans: DataFrame) -> DataFrame:
    """Distinct loans and amount disbursed per month, with a running total.

    The running total is a window over the monthly aggregate (one row per month), not over loans.
    """
    monthly = (
        latest_loans.where(F.col("disbursement_date").isNotNull())
        .groupBy(F.year("disbursement_date").cast("int").alias("year"), F.month("disbursement_date").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("decimal(22,2)").alias("disbursed"),
        )
    )
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year", "month", "loans", "disbursed", F.sum("disbursed").over(running).cast("decimal(22,2)").alias("cumulative_disbursed")
    )


def band_default_rates(latest_loans: DataFrame, borrowers: DataFrame, band: Column) -> DataFrame:
    """Loans, defaults (60+ days past due) and default rate per band of the loans' current borrowers.

    ``band`` is computed from a borrower's row. Loans are counted for each borrower before the join, so a
    borrower with many loans reaches it as one row; loans without a current borrower drop out.
    """
    counted = latest_loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_loans"), F.count(F.when(F.col("days_past_due") >= 60, True)).alias("_defaults")
    )
    return (
        counted.join(borrowers.select("customer_id", band.alias("band")), "customer_id")
        .groupBy("band")
        .agg(F.sum("_loans").alias("loans"), F.sum("_defaults").alias("default_loans"))
        .select("band", "loans", "default_loans", (F.col("default_loans") / F.col("loans")).cast("double").alias("default_rate"))
    )


def floor_band(value: Column, width: int) -> Column:
    """The largest multiple of ``width`` not above ``value``; NULL stays NULL."""
    return (F.floor(value / width) * width).cast("int")


def credit_score_band_default_rates(latest_loans: DataFrame, borrowers: DataFrame, width: int = 50) -> DataFrame:
    """Default rate per ``width``-point credit-score band of the loans' current borrowers."""
    return band_default_rates(latest_loans, borrowers, floor_band(F.col("credit_score"), width))


def borrower_age_band_default_rates(latest_loans: DataFrame, borrowers: DataFrame, as_of=None, width: int = 10) -> DataFrame:
    """Default rate per ``width``-year band of borrower age at ``as_of``."""
    return band_default_rates(latest_loans, borrowers, floor_band(age_in_years(F.col("dob"), as_date(as_of)), width))


def delivered_versions(raw_loans: DataFrame) -> DataFrame:
    """One cleaned version per (loan, delivered file): the newest row of that loan in that file.

    Copies inside a file collapse here, so a loan's versions are bounded by the number of files
    it was delivered in, however many rows it has.
    """
    versions = cleaned_loan_versions(raw_loans)
    payload = ("loan_id", "loaded_at", "filename", "days_past_due", "outstanding_balance")
    newest = F.max(F.struct(*[F.col(c) for c in payload[1:]])).alias("_v")
    return versions.groupBy("loan_id", "loaded_at", "filename").agg(newest).select(
        "loan_id", "loaded_at", "filename", "_v.days_past_due", "_v.outstanding_balance"
    )


def arrears_roll_rates(raw_loans: DataFrame) -> DataFrame:
    """How loans move between arrears buckets from one delivered version to the next.

    Each loan's versions (one per file it was delivered in) are ordered by load time and file
    name; every consecutive pair is one transition from the earlier version's bucket to the
    later one's. ``share`` is the part of the transitions leaving ``from_bucket`` that end in
    ``to_bucket``; ``balance`` sums the later versions' outstanding balances.
    """
    from loanstar.functions import arrears_bucket_name

    versions = delivered_versions(raw_loans).withColumn("bucket", arrears_bucket_name(F.col("days_past_due")))
    order = Window.partitionBy("loan_id").orderBy("loaded_at", "filename")
    pairs = versions.select(
        F.lag("bucket").over(order).alias("from_bucket"),
        F.col("bucket").alias("to_bucket"),
        "outstanding_balance",
    ).where(F.col("from_bucket").isNotNull())
    counts = pairs.groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.coalesce(F.sum("outstanding_balance"), F.lit(0)).cast("decimal(22,2)").alias("balance"),
    )
    per_source = Window.partitionBy("from_bucket")
    return counts.select(
        "from_bucket",
        "to_bucket",
        "transitions",
        (F.col("transitions") / F.sum("transitions").over(per_source)).cast("double").alias("share"),
        "balance",
    )


def vintage_default_curve(latest_loans: DataFrame, as_of=None, grace_days: int = 60) -> DataFrame:
    """Cumulative share of each yearly vintage that has defaulted, by months on book.

    A current loan in default (60+ days past due) is taken to have defaulted ``grace_days``
    after its delinquency started (when that date is missing, at the reporting date). Months
    run from 0 to the age of the vintage's oldest loan at ``as_of``, so the last month counts every
    default so far; loans that are still younger than a month count as not defaulted in it. The curve has one row per (vintage, month), built from a
    per-(vintage, month) count and a window over those few rows.
    """
    as_of_date = as_date(as_of)
    loans = latest_loans.where(F.col("disbursement_date").isNotNull() & (F.col("disbursement_date") <= as_of_date))
    defaulted_on = F.coalesce(F.date_add(F.col("delinquency_start_date"), grace_days), as_of_date)
    months_to_default = F.floor(F.months_between(F.least(defaulted_on, as_of_date), F.col("disbursement_date"))).cast("int")
    marked = loans.select(
        F.year("disbursement_date").cast("int").alias("vintage"),
        F.when(F.col("days_past_due") >= 60, F.greatest(months_to_default, F.lit(0))).alias("default_month"),
        F.floor(F.months_between(as_of_date, F.col("disbursement_date"))).cast("int").alias("age"),
    )
    sizes = marked.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"), F.max("age").alias("max_month"))
    defaults = marked.where(F.col("default_month").isNotNull()).groupBy("vintage", "default_month").agg(
        F.count(F.lit(1)).alias("new_defaults")
    )
    months = sizes.select("vintage", "loans", F.explode(F.sequence(F.lit(0), F.col("max_month"))).alias("months_on_book"))
    curve = months.join(
        defaults, (months["vintage"] == defaults["vintage"]) & (months["months_on_book"] == defaults["default_month"]), "left"
    ).select(months["vintage"], "months_on_book", "loans", F.coalesce("new_defaults", F.lit(0)).alias("new_defaults"))
    running = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select(
        "vintage",
        "months_on_book",
        "loans",
        F.sum("new_defaults").over(running).cast("bigint").alias("defaulted"),
        (F.sum("new_defaults").over(running) / F.col("loans")).cast("double").alias("cumulative_default_rate"),
    )
