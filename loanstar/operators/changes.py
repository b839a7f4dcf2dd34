"""What differs between two versions of the loan mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators.warehouse import MART_COLUMNS
from loanstar.session import store_rows

#: Other loans shift a loan's month rank, so it says nothing about the loan.
COMPARED_COLUMNS = tuple(c for c in MART_COLUMNS if c != "disbursement_month_rank")


def mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each loan whose rows, repeats counted, are not the same in both marts.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_rows`` and ``new_rows`` count the loan's
    rows. ``changed_columns`` names, for changed loans, the columns with other distinct values (none if
    only repeats differ). Equal rows are counted first, and only loans with a difference go further.
    """
    sides = [mart.select(*COMPARED_COLUMNS, F.lit(o).alias("_old"), F.lit(n).alias("_new")) for mart, o, n in ((old, 1, 0), (new, 0, 1))]
    counted = sides[0].unionByName(sides[1]).groupBy(*COMPARED_COLUMNS).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    rows = store_rows(counted, "mart-changes")
    differing = rows.where("_old <> _new").select("loan_id").distinct()

    def values(column: str, side: str):
        return F.array_sort(F.collect_set(F.when(F.col(side) > 0, F.struct(F.col(column)))))

    fields = [c for c in COMPARED_COLUMNS if c != "loan_id"]
    loans = (
        rows.join(differing, "loan_id", "left_semi")
        .groupBy("loan_id")
        .agg(
            F.sum("_old").alias("old_rows"),
            F.sum("_new").alias("new_rows"),
            F.array_compact(F.array(*[F.when(values(c, "_old") != values(c, "_new"), F.lit(c)) for c in fields])).alias("changed_columns"),
        )
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return loans.select("loan_id", change.alias("change"), "old_rows", "new_rows", F.when(change == "changed", F.col("changed_columns")).alias("changed_columns"))
