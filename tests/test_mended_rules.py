"""Stray quotes in CSV lines, numbers that only Java reads, independent draws for equal rows, linked chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanstar.functions.casting import cast_failure, to_int
from loanstar.operators.components import connected_components
from loanstar.operators.portfolio import stratified_sample


def test_integers_take_plain_numbers_only(spark):
    df = spark.createDataFrame([(t,) for t in ("650D", "650f", "0x1p3", " 650.5 ", "1e2", "true")], "t string")
    got = df.select(to_int(F.col("t"), strict=False).alias("n"), cast_failure(F.col("t"), "int").alias("why")).collect()
    assert [r["n"] for r in got] == [None, None, None, 650, 100, 1]
    assert [r["why"] for r in got] == ["not_numeric"] * 3 + [None] * 3


def test_equal_rows_are_drawn_independently(spark):
    row = "'L' loan_id, 'C' dim_customer_id, 'B' dim_branch_id, date'2024-01-01' disbursement_date, 1 outstanding_bal, 0 days_late, 0 default_status"
    drawn = stratified_sample(spark.range(10_000).selectExpr(*row.split(", "))).count()
    assert 50 <= drawn <= 150


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(500, 520)] + [(7000, 7000), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 500 for i in [1000, *range(500, 520)]}
