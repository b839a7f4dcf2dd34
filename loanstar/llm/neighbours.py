"""Bring each document together with the one that follows it, however large the corpus."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.llm.tables import with_text

RUNS_PER_PARTITION = 8


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and ``next_text``, the text of the document with the next higher id (after the last: the first).

    Null ids come last; rows that share an id are ordered by a hash of their text, so each row has one
    successor. A null text is empty. Other columns are ignored.

    The order is cut into a few runs for each shuffle partition, by bounds that are broadcast. The first
    document of each run is also sent to the run before it, so every text moves once and each run is
    read in order.
    """
    spark = docs.sparkSession
    runs = RUNS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = with_text(docs, text_col)
    keyed = docs.select(docs[id_col].alias("id"), text.alias("text"), docs[id_col].isNull().alias("unknown"), F.xxhash64(text).alias("hash"))
    order = ["unknown", "id", "hash"]
    ranges = keyed.select(*order).repartitionByRange(runs, *order)
    firsts = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct(*order)).alias("first")).select("first.*").collect()

    def comparable(unknown: bool, doc_id, text_hash: int) -> tuple:
        return (1, text_hash) if unknown else (0, doc_id, text_hash)

    bounds = spark.sparkContext.broadcast(sorted(comparable(*row) for row in firsts))

    @F.pandas_udf("array<int>")
    def runs_of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        edges = bounds.value
        for batch in batches:
            found = []
            for key in map(comparable, *batch):
                run = bisect_right(edges, key)
                found.append([run, -((run - 1) or len(edges))] if edges[run - 1] == key else [run])  # negative: sent ahead
            yield pd.Series(found)

    dealt = keyed.withColumn("place", F.explode(runs_of("unknown", F.coalesce("id", F.lit(0).cast(docs.schema[id_col].dataType)), "hash")))
    dealt = dealt.withColumn("run", F.abs("place")).withColumn("ahead", F.col("place") < 0)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            found = []
            for doc_id, text, ahead in zip(batch["id"], batch["text"], batch["ahead"]):
                if held is not None:
                    found.append((*held, text))
                held = None if ahead else (doc_id, text)
            yield pd.DataFrame(found, columns=["id", "text", "next_text"], dtype=object)

    ordered = dealt.repartition(runs, "run").sortWithinPartitions("run", "ahead", *order)
    texts = ordered.select(F.col("id").cast("string").alias("id"), "text", "ahead").mapInPandas(follow, "id string, text string, next_text string")
    return texts.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "text", "next_text")
