"""Warehouse tables against the reference SQL, hand-built edge cases and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanstar.operators import cleaning, relational, warehouse
from loanstar.plans import warehouse as builds

WAREHOUSE_BUILDS = [
    "clean_loan_records",
    "clean_borrower_records",
    "clean_branch_records",
    "build_customer_dimension",
    "build_branch_dimension",
    "build_loan_fact",
    "build_loan_mart",
]


def test_strict_clean_stops_on_bad_values(spark, small_dir):
    with pytest.raises(Exception):
        builds.build_loan_fact(spark, small_dir, strict=True).collect()


def test_cleaning_is_idempotent_on_text_columns(spark, small_dir):
    once = builds.clean_branch_records(spark, small_dir, strict=False)
    twice = cleaning.clean_branches(once.withColumn("opened_date", F.col("opened_date").cast("string")), strict=False)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def _star(spark, loans, customers, branches):
    loan_cols = "loan_id string, customer_id string, branch_id string, disbursement_date string, days_past_due string"
    raw_loans = spark.createDataFrame(loans, loan_cols)
    for c in ["loan_product", "maturity_date", "loan_amount", "interest_rate", "installment_amount", "outstanding_balance",
              "loan_status", "amount_overdue", "delinquency_start_date", "default_flag"]:
        raw_loans = raw_loans.withColumn(c, F.lit(None).cast("string"))
    raw_customers = spark.createDataFrame(customers, "customer_id string, gender string")
    for c in ["customer_name", "dob", "marital_status", "employment_status", "income_bracket", "region", "credit_score"]:
        raw_customers = raw_customers.withColumn(c, F.lit(None).cast("string"))
    raw_branches = spark.createDataFrame(branches, "branch_id string")
    for c in ["branch_name", "region", "country", "manager_name", "opened_date", "branch_type"]:
        raw_branches = raw_branches.withColumn(c, F.lit(None).cast("string"))
    fact = warehouse.fact_loans(cleaning.clean_loans(raw_loans, strict=False))
    customers_dim = warehouse.dim_customers(cleaning.clean_customers(raw_customers, strict=False))
    branches_dim = warehouse.dim_branches(cleaning.clean_branches(raw_branches, strict=False))
    return fact, customers_dim, branches_dim


def test_repeated_dimension_keys_multiply_and_orphans_drop(spark):
    # Made-up keys for the test: C1 is delivered twice, C9 and B9 exist in no dimension.
    fact, customers, branches = _star(
        spark,
        [("L1", "c1 ", "b1", "2024-01-05", "0"), ("L2", "C9", "B1", "2024-01-31", "0"), ("L3", "C1", "B9", "2024-06-01", "0"),
         ("L4", None, "B1", "2024-06-01", "0"), (" ", "C1", "B1", "2024-06-01", "0")],
        [("c1", "male"), (" C1", "F"), ("  ", "male"), (None, "male")],
        [("B1",), ("b1 ",)],
    )
    mart = warehouse.loan_mart(fact, customers, branches)
    assert fact.count() == 4
    assert customers.count() == 2
    assert sorted(r["loan_id"] for r in mart.collect()) == ["L1"] * 4


def test_month_rank_is_gapless_with_null_last(spark):
    fact, customers, branches = _star(
        spark,
        [("L1", "C1", "B1", "2024-01-05", "0"), ("L2", "C1", "B1", "2024-01-31", "0"), ("L3", "C1", "B1", "2024-06-01", "0"),
         ("L4", "C1", "B1", None, "0"), ("L5", "C9", "B1", "2024-03-01", "0")],
        [("C1", "male")],
        [("B1",)],
    )
    ranks = {r["loan_id"]: r["disbursement_month_rank"] for r in warehouse.loan_mart(fact, customers, branches).collect()}
    assert ranks == {"L1": 1, "L2": 1, "L3": 2, "L4": 3}


def test_month_rank_equals_plain_window(spark, small_dir):
    from pyspark.sql import Window

    mart = builds.build_loan_mart(spark, small_dir, strict=False)
    order = Window.orderBy(F.col("disbursement_year").asc_nulls_last(), F.col("disbursement_month").asc_nulls_last())
    plain = mart.withColumn("plain", F.dense_rank().over(order))
    assert plain.where(F.col("plain") != F.col("disbursement_month_rank")).count() == 0


def test_mart_plan_has_no_python_and_broadcasts_branches(spark, small_dir):
    mart = builds.build_loan_mart(spark, small_dir, strict=False)
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    optimized = mart._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in optimized
    # the global window sees only distinct months, never loan rows
    assert "SinglePartition" not in plan or "Aggregate" in plan


def test_disbursement_dates_fall_in_month_columns(spark, small_dir):
    mart = builds.build_loan_mart(spark, small_dir, strict=False)
    bad = mart.where(
        F.col("disbursement_date").isNotNull()
        & ((F.year("disbursement_date") != F.col("disbursement_year")) | (F.month("disbursement_date") != F.col("disbursement_month")))
    )
    assert bad.count() == 0
    assert mart.schema["disbursement_date"].dataType.typeName() == "date"


def test_validation_flags_exactly_what_strict_cleaning_rejects(spark):
    # Made-up staged values: one good and one bad value per typed column.
    from loanstar.operators.cleaning import LOAN_CASTS, validate_loans

    good = {"date": "2024-01-31", "int": "1.0", "decimal(12,2)": " 10.5 ", "decimal(5,2)": "7", "decimal(6,2)": "12.5"}
    bad = {"date": "2024-02-30", "int": "yes", "decimal(12,2)": "1,234.00", "decimal(5,2)": "1000", "decimal(6,2)": "N/A"}
    base = {c: None for c in ("loan_id", "customer_id", "branch_id", "loan_product", "loan_status", "officer_note")}
    for column, target in LOAN_CASTS:
        rows = []
        for value in (good[target], bad[target]):
            row = dict(base, filename="f.csv", loan_id="L1")
            row.update({c: good[t] for c, t in LOAN_CASTS})
            row[column] = value
            rows.append(row)
        names = sorted(rows[0])
        df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ", ".join(f"{n} string" for n in names))
        df = df.withColumn("loaded_at", F.current_timestamp())
        flagged = validate_loans(df).collect()
        assert [(r["column_name"], r["raw_value"]) for r in flagged] == [(column, bad[target])]
        cleaning.clean_loans(df.limit(1), strict=True).collect()
        with pytest.raises(Exception):
            cleaning.clean_loans(df.where(F.col(column) == bad[target]), strict=True).collect()


def test_salted_borrower_join_gives_the_same_mart(spark, small_dir):
    fact, customers, branches = builds.star_schema(spark, small_dir, strict=False)
    plain = warehouse.loan_mart(fact, customers, branches, salt_hot_keys=False)
    salted = warehouse.loan_mart(fact, customers, branches, salt_hot_keys=True)
    assert relational.hot_keys(fact, "customer_id")  # three borrowers carry far more than 1% here
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def test_salted_join_handles_a_key_with_a_third_of_the_rows(spark):
    left = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id"))).alias("k"), "id"
    )
    right = spark.createDataFrame([("HOT", "a"), ("HOT", "b"), ("K1", "c"), ("K9", "d")], "rk string, v string")
    hot = relational.hot_keys(left, "k", 0.2)
    assert hot == ["HOT"]
    joined = relational.salted_join(left, right, "k", "rk", hot, salts=4)
    assert joined.count() == 1000 * 2 + 1 + 0
    kept = relational.salted_join(left, right, "k", "rk", hot, salts=4, how="left_semi")
    assert kept.count() == 1000 + 1
    outer = relational.salted_join(left, right, "k", "rk", hot, salts=4, how="left")
    assert outer.count() == 1000 * 2 + 2000 and outer.where(F.col("v").isNull()).count() == 1999
