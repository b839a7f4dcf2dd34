"""Deal a corpus into shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import number_rows

SLICE_BITS = 12


def interleave_shards(rows: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    Rows of each source are shuffled by a seeded hash of their id and spread evenly over the
    whole order: the r-th of n rows stands at (r + 1/2) / n. Cutting that order into equal runs
    gives shards whose sizes differ by one row at most and whose share of every source is that of
    the corpus. A null source is a source of its own. Input columns named ``shard`` or ``slot``
    are replaced. All columns move with the rows, so pass ids and measures and join texts later.
    """
    rows = rows.drop("shard", "slot")
    named = F.concat(F.lit("="), F.col(source_col).cast("string"))
    hashed = rows.withColumns({"_source": F.coalesce(named, F.lit("")), "_hash": F.xxhash64(F.col(id_col), F.lit(seed)), "_row": F.xxhash64(*rows.columns)})
    hashed = hashed.withColumn("_slice", F.shiftright("_hash", 64 - SLICE_BITS))
    ranked = number_rows(hashed, ["_source"], "_slice", ["_hash", "_row"])
    height = (F.col("place") + 0.5) / F.col("total")
    spread = ranked.select(*rows.columns, "_hash", "_row", height.alias("_height"), F.floor(height * (1 << SLICE_BITS)).alias("_slice"))
    dealt = number_rows(spread, [], "_slice", ["_height", "_hash", "_row"])
    shard = F.expr(f"place * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return dealt.withColumn("shard", shard).withColumn("slot", F.col("place") - first).select(*rows.columns, F.col("shard").cast("int"), "slot")
