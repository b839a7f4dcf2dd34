"""Reports, datasets, quality and current-state jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanstar.operators import datasets
from loanstar.operators.topk import top_k_with_ties
from loanstar.plans import reports
from loanstar.plans.warehouse import report_mart

AS_OF = "2025-11-30"
PLAIN = [
    "build_inference_set",
    "portfolio_at_risk_by_branch",
    "par_ratio_balance_basis",
    "cohort_default_rates",
    "product_portfolio_summary",
    "segment_default_rates",
    "region_branch_rollup",
    "top_branches_by_balance",
    "top_overdue_borrowers",
    "borrower_exposure",
    "product_mix_by_branch",
    "arrears_bucket_by_month",
    "maturity_profile",
    "default_flag_mismatch",
    "status_arrears_crosstab",
    "orphan_loan_report",
    "reconcile_layer_counts",
    "validate_loan_records",
    "validate_borrower_records",
    "validate_branch_records",
    "profile_raw_columns",
    "duplicate_key_report",
    "exact_duplicate_rows",
    "latest_loan_state",
    "current_borrower_dimension",
    "monthly_disbursement_trend",
    "credit_score_band_default_rates",
    "arrears_roll_rates",
    "borrower_history_dimension",
    "loan_correction_log",
    "month_end_portfolio_trend",
    "collections_worklist",
    "branch_concentration_report",
    "build_point_in_time_training_set",
]
DATED = ["expected_installment_inflow", "ml_set_drift_report", "vintage_default_curve", "build_training_set", "build_testing_set", "training_set_without_leaky_columns", "assign_ml_split", "borrower_age_band_default_rates"]


ODD = [
    "latest_loan_state", "duplicate_key_report", "profile_raw_columns", "orphan_loan_report", "borrower_history_dimension",
    "loan_correction_log", "month_end_portfolio_trend", "collections_worklist", "branch_concentration_report",
    "build_point_in_time_training_set",
]


def test_model_datasets_are_disjoint(spark, small_dir):
    mart = report_mart(spark, small_dir)
    keys = ["loan_id", "fact_customer_id", "dim_customer_id", "disbursement_date"]
    train = datasets.training_set(mart, AS_OF).select(*keys)
    test = datasets.testing_set(mart, AS_OF).select(*keys)
    infer = datasets.inference_set(mart).select(*keys)
    assert train.intersect(test).count() == 0
    assert train.intersect(infer).count() == 0
    assert test.intersect(infer).count() == 0


def test_split_boundaries(spark):
    # Made-up mart rows: only the disbursement date and default status matter here.
    rows = [("2021-12-31", 0), ("2022-01-01", 0), ("2024-12-31", 1), ("2025-01-01", 0), ("2025-10-01", 0),
            ("2025-10-02", 0), ("2025-11-30", 0), ("2025-11-15", 1), (None, 0)]
    mart = spark.createDataFrame(rows, "d string, default_status int").select(
        F.col("d").cast("date").alias("disbursement_date"), "default_status"
    )
    got = [r[0] for r in mart.select(datasets.split_label("2026-06-01")).collect()]
    assert got == ["none", "training", "training", "testing", "testing", "none", "inference", "none", "none"]
    young = spark.createDataFrame([("2025-02-28",), ("2025-03-01",)], "d string").select(F.col("d").cast("date").alias("disbursement_date"))
    kept = datasets.seasoned_only(young, "disbursement_date", 6, "2025-08-31").collect()
    assert [str(r[0]) for r in kept] == ["2025-02-28"]


def test_top_k_with_ties_matches_brute_force(spark):
    values = [5, 9, 9, 7, 7, 7, 3, None, 1, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for k in (1, 2, 3, 4, 5, 10):
        got = {(r["id"], r["rank"]) for r in top_k_with_ties(df, "v", k).collect()}
        ranks = {}
        for i, v in enumerate(values):
            larger = sum(1 for w in values if w is not None and (v is None or w > v))
            ranks[i] = 1 + larger
        assert got == {(i, r) for i, r in ranks.items() if r <= k}


def test_approx_distinct_borrowers_within_five_percent(spark, medium_dir):
    approx = {r["branch_id"]: (r["borrowers"], r["loan_rows"]) for r in reports.approx_distinct_borrowers_by_branch(spark, medium_dir).collect()}
    from loanstar.operators import cleaning
    from loanstar.sources import staging

    c = cleaning.clean_loans(staging.read_loans(spark, medium_dir), strict=False)
    exact = {
        r["branch_id"]: (r["b"], r["n"])
        for r in c.where((F.col("branch_id").isNotNull()) & (F.col("branch_id") != ""))
        .groupBy("branch_id")
        .agg(F.count_distinct(F.when(F.col("customer_id") != "", F.col("customer_id"))).alias("b"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, (estimate, rows) in approx.items():
        true_count, true_rows = exact[key]
        assert rows == true_rows
        assert abs(estimate - true_count) <= 0.05 * true_count


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    from loanstar.operators import cleaning
    from loanstar.sources import staging

    got = reports.approx_balance_quantiles_by_product(spark, medium_dir).collect()
    c = cleaning.clean_loans(staging.read_loans(spark, medium_dir), strict=False)
    for row in got:
        same = F.col("loan_product").eqNullSafe(F.lit(row["loan_product"]))
        balances = sorted(float(r[0]) for r in c.where(same & F.col("outstanding_balance").isNotNull()).select("outstanding_balance").collect())
        assert row["loans"] == len(balances)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            share = sum(1 for b in balances if b <= row[name]) / len(balances)
            assert abs(share - q) <= 0.01 + 1.0 / len(balances)


def test_stratified_sample_is_reproducible_and_proportional(spark, medium_dir):
    first = reports.stratified_audit_sample(spark, medium_dir, fraction=0.1, seed=3)
    second = reports.stratified_audit_sample(spark, medium_dir, fraction=0.1, seed=3)
    a, b = sorted(map(tuple, first.collect()), key=str), sorted(map(tuple, second.collect()), key=str)
    assert a == b
    total = report_mart(spark, medium_dir).count()
    assert 0.07 * total <= len(a) <= 0.13 * total


def test_stamp_load_ids_unique_across_loads(spark, small_dir):
    one = reports.stamp_load_ids(spark, small_dir, load_id="load-1")
    two = reports.stamp_load_ids(spark, small_dir, load_id="load-2")
    ids = one.select("_row_id").union(two.select("_row_id"))
    assert ids.where(F.col("_row_id").isNull()).count() == 0
    assert ids.distinct().count() == ids.count() == 2 * one.count()
    assert one.select("_load_id").distinct().collect()[0][0] == "load-1"
