"""How far the distribution of a model's features has moved between two datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.operators.ranking import cumulative_counts

CATEGORIES = ("loan_product", "gender", "marital_status", "employment_status", "income_bracket", "region", "branch_type")
NUMBERS = ("disbursed_amt", "outstanding_bal", "interest_rate")


def feature_drift(training: DataFrame, inference: DataFrame, categories=CATEGORIES, numbers=NUMBERS) -> DataFrame:
    """One row per feature with its drift from 0 (same distribution) to 1 (nothing shared).

    For a category, half the summed differences of the values' shares (NULL is a value); for a
    number, the largest difference of the cumulative shares, over rows that have a value.
    """
    rows = training.select(*categories, *numbers, F.lit(1).alias("_t"), F.lit(0).alias("_i")).unionByName(
        inference.select(*categories, *numbers, F.lit(0).alias("_t"), F.lit(1).alias("_i"))
    )

    def counted(names, kind: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast(kind).alias("value")) for n in names])
        values = rows.select("_t", "_i", F.explode(cells).alias("_cell")).select("_t", "_i", "_cell.*")
        return values.groupBy("feature", "value").agg(F.sum("_t").alias("t"), F.sum("_i").alias("i"))

    def summary(df: DataFrame, names, rows_t: Column, rows_i: Column, drift) -> DataFrame:
        features = df.sparkSession.createDataFrame([(n,) for n in names], "feature string")
        totals = df.groupBy("feature").agg(rows_t.alias("training_rows"), rows_i.alias("inference_rows"), drift.alias("drift"))
        return features.join(totals, "feature", "left").select(
            "feature",
            F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"),
            F.coalesce("inference_rows", F.lit(0)).cast("bigint").alias("inference_rows"),
            F.when((F.col("training_rows") > 0) & (F.col("inference_rows") > 0), F.col("drift")).alias("drift"),
        )

    def gap(t: str, i: str, all_t: str, all_i: str) -> Column:
        return F.abs(F.try_divide(F.col(t).cast("double"), F.col(all_t)) - F.try_divide(F.col(i).cast("double"), F.col(all_i)))

    texts = counted(categories, "string")
    sizes = texts.groupBy(F.col("feature").alias("_feature")).agg(F.sum("t").alias("t_all"), F.sum("i").alias("i_all"))
    texts = texts.join(sizes, F.col("feature") == F.col("_feature"))
    amounts = cumulative_counts(counted(numbers, "decimal(14,2)").where("value IS NOT NULL"), "feature", "value", ["t", "i"])
    return summary(texts, categories, F.sum("t"), F.sum("i"), F.sum(gap("t", "i", "t_all", "i_all")) / 2).unionByName(
        summary(amounts, numbers, F.max("t_all"), F.max("i_all"), F.max(gap("t_upto", "i_upto", "t_all", "i_all")))
    )
