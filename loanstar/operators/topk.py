"""Top-k with ties at the cut, ranked without moving all rows to one task.

``rank = 1 + number of rows with a strictly larger value`` (NULL ranks after every value).
Only the distinct values are ranked: Spark's ordered ``limit`` keeps the ``k`` largest
distinct values (each partition keeps its own k, then k x partitions are merged), a window
ranks those at most ``k`` rows, and they are broadcast back to the rows carrying them.
Every row whose value reaches rank ``k`` is kept, however many tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks within the ``k`` largest, with their rank (int)."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    best = counts.orderBy(F.col(value).desc_nulls_last()).limit(k)
    order = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = best.select(
        F.col(value).alias("_value"),
        (F.lit(1) + F.coalesce(F.sum("_rows").over(order), F.lit(0))).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    joined = df.join(F.broadcast(ranked), df[value].eqNullSafe(ranked["_value"]), "inner")
    return joined.drop("_value")
