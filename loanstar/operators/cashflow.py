"""What the current loans are due to pay in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstar.functions import default_status


def expected_instalments(loans: DataFrame, as_of) -> DataFrame:
    """Per month after ``as_of``: the loans that owe an instalment, their sum, and the sum without loans in default.

    A loan with a balance owes one in each month up to that of its maturity. Loans are counted by that
    month first; what is due in a month is the sum over all later ones, so no loan is repeated for
    each month that it still runs.
    """
    now, last = F.trunc(F.lit(as_of).cast("date"), "month"), F.trunc("maturity_date", "month")
    owing = loans.where((F.col("outstanding_balance") > 0) & F.col("installment_amount").isNotNull() & (last > now))
    performing = F.when(default_status(F.col("days_past_due")) == 1, F.lit(0)).otherwise(F.col("installment_amount"))
    ending = owing.groupBy(last.alias("last")).agg(
        F.count("*").alias("loans"), F.sum("installment_amount").alias("expected"), F.sum(performing).alias("expected_performing")
    )
    in_order = Window.orderBy("last")  # a row a month, bounded by the calendar
    later = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def due(name: str, kind: str) -> Column:
        return F.sum(name).over(later).cast(kind).alias(name)

    since = F.add_months(F.coalesce(F.lag("last").over(in_order), now), 1)
    months = ending.select(since.alias("since"), "last", due("loans", "bigint"), due("expected", "decimal(22,2)"), due("expected_performing", "decimal(22,2)"))
    return months.select(F.explode(F.expr("sequence(since, last, interval 1 month)")).alias("month"), "loans", "expected", "expected_performing")
