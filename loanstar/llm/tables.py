"""Helpers that several corpus operators share: gapless numbering and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def with_text(docs: DataFrame, text_col: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def uniform(*parts: Column) -> Column:
    """A reproducible number between 0 and 1, both excluded, drawn from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, stored, with a broadcast hint if it has at most ``rows`` rows."""
    stored = table.checkpoint()
    return F.broadcast(stored) if stored.count() <= rows else stored


def number_rows(rows: DataFrame, groups: list[str], slice_col: str, order: list[str]) -> DataFrame:
    """Add ``place``, a gapless number from 0 within each group, and ``total``, the group's rows.

    ``slice_col`` must rise with ``order`` and cut each group into many slices. Rows are only
    sorted within a slice; the slices' sizes give each one its first number, so a group that holds
    most of the table is still numbered by many tasks.
    """
    sizes = rows.groupBy(*groups, slice_col).agg(F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups)
    before = group.orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *groups,
        slice_col,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(group).alias("total"),
    )
    within = Window.partitionBy(*groups, slice_col).orderBy(*order)
    numbered = rows.withColumn("_within", F.row_number().over(within))
    return numbered.join(starts, [*groups, slice_col]).withColumn("place", F.col("_start") + F.col("_within") - 1).drop("_start", "_within")


def pair_tiles(member: str, size: str, tile: int) -> Column:
    """The tiles that a member of a group of ``size`` goes to, so that every two members share one.

    The group is cut into slices of about ``tile`` members by hash, and each two slices are a tile;
    a group of up to ``tile`` members is one tile.
    """
    slices = F.ceil(F.col(size) / tile)
    own = F.pmod(F.xxhash64(member), slices)
    others = F.sequence(F.lit(0).cast("long"), slices - 1)
    return F.transform(others, lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
