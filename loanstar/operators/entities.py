"""Borrower entity resolution: group staged borrower rows that describe the same person.

Two rows are linked when they share a non-empty cleaned ``customer_id``, or when both their
``customer_name`` (compared without case) and ``dob`` are equal and present. An entity is a
connected component of these links, named by its smallest ``customer_id``.

The rows are reduced to links between a key and a (name, birth date) pair; the general component
search then groups them in a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators import cleaning
from loanstar.operators.components import connected_components


def link_edges(raw_borrowers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keys, edges): every usable key, and the distinct (key, name-and-birth-date) links."""
    clean = cleaning.clean_customers(raw_borrowers, strict=False)
    key = F.when(F.col("customer_id") != "", F.col("customer_id"))
    person = F.when(
        F.col("customer_name").isNotNull() & F.col("dob").isNotNull(),
        F.concat_ws("|", F.lower(F.col("customer_name")), F.col("dob").cast("string")),
    )
    nodes = clean.select(key.alias("key"), person.alias("person"))
    keys = nodes.where(F.col("key").isNotNull()).select("key").distinct()
    edges = nodes.where(F.col("key").isNotNull() & F.col("person").isNotNull()).distinct()
    return keys, edges


def resolve_entities(raw_borrowers: DataFrame) -> DataFrame:
    """``(customer_id, entity_id)`` for every distinct usable key."""
    keys, edges = link_edges(raw_borrowers)
    # the prefixes keep keys and persons apart and make the smallest node of a component a key
    links = edges.select(F.concat(F.lit("0"), "key").alias("key"), F.concat(F.lit("1"), "person").alias("person"))
    found = connected_components(links).where(F.col("node").startswith("0"))
    entities = found.select(F.substring("node", 2, 1 << 30).alias("key"), F.substring("component", 2, 1 << 30).alias("entity_id"))
    return keys.join(entities, "key", "left").select(F.col("key").alias("customer_id"), F.coalesce("entity_id", "key").alias("entity_id"))
