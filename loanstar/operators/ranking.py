"""Positions of rows among the values of their group, without sorting a whole group in one task.

A branch or a model feature may hold a third of all rows, so a window over the group would put
them in one task. Here equal values are counted first, the counts are cut into ranges of the value
(at most 100,000 distinct values each for amounts with two decimals), and only the range totals are
summed over the whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1000


def same_values(left: DataFrame, right: DataFrame, names: list[str]):
    """Join condition: equal in all of ``names``, where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[n]) for n in names])


def cumulative_counts(counts: DataFrame, group: str, value: str, amounts: list[str], width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``<amount>_upto`` (rows of the group with at most this value) and ``<amount>_all`` to each count.

    ``counts`` has one row for each (group, value); a NULL value is lower than all others.
    """
    ranged = counts.withColumn("_range", F.floor(F.col(value) / width))
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(a).alias(a) for a in amounts])
    whole = Window.partitionBy(group)
    lower = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group,
        "_range",
        *[F.coalesce(F.sum(a).over(lower), F.lit(0)).alias(f"_{a}_lower") for a in amounts],
        *[F.sum(a).over(whole).alias(f"{a}_all") for a in amounts],
    )
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(a).over(within).alias(f"_{a}_within") for a in amounts])
    return summed.join(offsets, same_values(summed, offsets, [group, "_range"])).select(
        *[summed[c] for c in counts.columns],
        *[(F.col(f"_{a}_lower") + F.col(f"_{a}_within")).alias(f"{a}_upto") for a in amounts],
        *[F.col(f"{a}_all") for a in amounts],
    )


def rank_in_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``rank``: 1 + the rows of the same group with a strictly larger value (NULL is lowest)."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("rows"))
    placed = cumulative_counts(counts, group, value, ["rows"]).select(
        F.col(group).alias("_group"), F.col(value).alias("_value"), (F.lit(1) + F.col("rows_all") - F.col("rows_upto")).cast("int").alias("rank")
    )
    match = df[group].eqNullSafe(placed["_group"]) & df[value].eqNullSafe(placed["_value"])
    return df.join(placed, match).drop("_group", "_value")
