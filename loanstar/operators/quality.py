"""Data-quality reports: column profiles, repeated keys and rows, orphans and layer counts.

Exact distinct counts are computed by grouping on (column, value) or on whole rows and then
counting groups: Spark pre-aggregates per partition, so a value repeated on a third of all
rows (a NULL column, a hot key) is reduced to one partial row per partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanstar.functions import normalize_code
from loanstar.operators import warehouse
from loanstar.operators.relational import union_by_name


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blanks, exact distinct non-NULL values and longest value."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.lit(c in text_cols).alias("is_text"),
                )
                for c in df.columns
            ]
        )
    )
    pairs = df.select(entries.alias("e")).select("e.column_name", "e.value", "e.is_text")
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(value.isNotNull() & (F.trim(value) == ""), F.col("n"))), F.lit(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(F.col("is_text"), F.length(value))).alias("max_length"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("blank_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        F.col("max_length").cast("int"),
    )


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Normalised keys on more than one row, with distinct rows and distinct raw spellings."""
    keyed = df.select(normalize_code(F.col(key)).alias("key_value"), *[F.col(c) for c in df.columns])
    keyed = keyed.where(F.col("key_value").isNotNull() & (F.col("key_value") != ""))
    per_row = keyed.groupBy("key_value", *df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("key_value")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(F.col(key)).alias("spellings"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            "key_value",
            F.col("row_count").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            F.col("spellings").cast("bigint"),
        )
    )


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and surplus copies of a table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def orphan_loans(fact: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Fact rows the star join drops, and which dimension they miss."""
    flagged = warehouse.key_match_flags(fact, customers, branches)
    missing = (
        F.when(~F.col("has_customer") & ~F.col("has_branch"), F.lit("both"))
        .when(~F.col("has_customer"), F.lit("customer"))
        .when(~F.col("has_branch"), F.lit("branch"))
    )
    return flagged.select("loan_id", "customer_id", "branch_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def layer_counts(staged: DataFrame, fact: DataFrame, customers: DataFrame, branches: DataFrame, mart: DataFrame) -> DataFrame:
    """Loan rows at each layer: staged, fact, matched (fact rows with both dimensions) and mart."""
    matched = warehouse.matched_fact_rows(fact, customers, branches)
    stages = [("staged", staged), ("fact", fact), ("matched", matched), ("mart", mart)]
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in stages]
    return union_by_name(counts, allow_missing=False)
