"""Mix the sources of a corpus to target weights by repeating documents a random number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import broadcast_if_small, uniform
from loanstar.session import checkpoint_dir


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... repeats, as far as they differ from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def extend(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(log))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, extend)["steps"]


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, smoothing: float, source_col: str, text_col: str) -> DataFrame:
    """``source`` and ``rate``, the mean number of times that each document of the source is used."""
    sizes = docs.groupBy(docs[source_col].alias("source")).agg(F.coalesce(F.sum(F.octet_length(docs[text_col])), F.lit(0)).cast("double").alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(smoothing))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.when(F.col("bytes") > 0, F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0))).otherwise(F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    all_bytes, all_weights = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    rate = F.col("weight") * F.lit((all_bytes or 0.0) / (all_weights or 1.0)) / F.col("bytes")
    return weighted.select("source", F.when(F.col("bytes") > 0, rate).otherwise(F.lit(1.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The documents, repeated or left out so that sources reach their target share of the bytes.

    ``weights`` names the share of each source (a missing source gets none, ``""`` stands for null).
    Without it, shares follow each source's bytes to the power ``smoothing``: 1 leaves the mixture
    as it is, 0 makes all sources equal. The corpus keeps its size in bytes. Each document is used
    a Poisson-distributed number of times around its source's rate, drawn from a hash of its id, its
    text and ``seed``; ``copy`` counts its uses from 1 and replaces an input column of that name. Rows
    come out in random order. A source without any text keeps rate 1.

    Rows that share id and text are used equally often. Those without an id are drawn each by
    itself, from their place in the table, so they only repeat a draw while its files stay the same.
    """
    checkpoint_dir(docs.sparkSession)
    rates = source_rates(docs, weights, smoothing, source_col, text_col).where("rate > 0")
    steps = broadcast_if_small(rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")))
    place = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    own = F.xxhash64(docs[id_col], docs[text_col], place)
    draw = uniform(F.col("_own"), F.lit(seed))
    repeated = (
        docs.withColumn("_own", own)
        .drop("copy")
        .join(steps, docs[source_col].eqNullSafe(steps["_source"]))
        .withColumn("_uses", F.size(F.filter("_steps", lambda step: step <= draw)))
        .where("_uses > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_uses"))))
        .drop("_source", "_steps", "_uses")
    )
    order = F.xxhash64(F.col("_own"), F.col("copy"), F.lit(seed))
    return repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order", "_own")
