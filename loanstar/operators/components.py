"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has two columns of one type; direction, repeats, self-links and nulls don't matter
    (a link with a null end is no link). Each round draws a fresh random order of the nodes, joins
    every node to its lowest neighbour and shrinks the graph to the nodes that were chosen. That
    removes a constant share of the nodes a round, so even a long chain takes logarithmic rounds.
    """
    checkpoint_dir(links.sparkSession)
    left, right = (F.col(f"`{name}`") for name in links.columns)
    edges = _undirected(links.select(left.alias("a"), right.alias("b"))).checkpoint()
    rounds: list[DataFrame] = []
    for seed in count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(seed))).alias("lowest"))
        lower = F.xxhash64("lowest", F.lit(seed)) < F.xxhash64("a", F.lit(seed))
        moved = chosen.select(F.col("a").alias("node"), F.when(lower, F.col("lowest")).otherwise(F.col("a")).alias("into")).checkpoint()
        rounds.append(moved)
        ends = moved.select(F.col("node").alias("a"), F.col("into").alias("a_into"))
        other_ends = moved.select(F.col("node").alias("b"), F.col("into").alias("b_into"))
        edges = _undirected(edges.join(ends, "a").join(other_ends, "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))).checkpoint()
        if edges.isEmpty():
            break
    roots = reduce(_follow, reversed(rounds))
    smallest = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(smallest, "into").select("node", "component")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Where the nodes of an earlier round end up once the later rounds are applied."""
    onward = later.select(F.col("node").alias("into"), F.col("into").alias("root"))
    return earlier.join(onward, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
