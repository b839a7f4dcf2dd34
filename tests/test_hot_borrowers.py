"""A borrower with half of all loans: the same totals as from the mart, and no task that gets all of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanstar.operators import exposure, portfolio, quality, warehouse
from loanstar.plans.warehouse import star_schema

from .oracle import spark_bag


def half_on_one_borrower(fact):
    """The fact with every second loan moved to one borrower, who is made up for the test."""
    moved = F.pmod(F.xxhash64("loan_id"), F.lit(2)) == 0
    return fact.withColumn("customer_id", F.when(moved, F.lit("HOT")).otherwise(F.col("customer_id")))


def test_totals_before_the_join_equal_the_marts(spark, odd_dir):
    star = star_schema(spark, odd_dir, strict=False)
    got = spark_bag(exposure.borrower_totals(*star).select("customer_id", "loan_rows", "outstanding", "overdue", "max_days_late"))
    assert got == spark_bag(portfolio.borrower_totals(warehouse.star_join(*star))) and got[1]


def test_orphans_of_a_hot_borrower_are_found_by_many_tasks(spark, small_dir):
    fact, customers, branches = star_schema(spark, small_dir, strict=False)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        orphans = quality.orphan_loans(half_on_one_borrower(fact), customers, branches).where("customer_id = 'HOT'")
        tasks = [r["count"] for r in orphans.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(tasks) > 300 and max(tasks) < sum(tasks) / 2
