"""Hand-computed cases for the column expressions, including odd and dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanstar import functions as L


def values(spark, expr, inputs, schema="s string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("s")).alias("out")).collect()]


def test_normalize_code(spark):
    assert values(spark, L.normalize_code, [" c1 ", "  ", None, "b007 "]) == ["C1", "", None, "B007"]


def test_title_case_starts_words_after_any_separator(spark):
    got = values(spark, L.title_case, ["self-employed", "o'BRIEN", " SME loan ", "3rd ave", "agri-business loan", "", None])
    assert got == ["Self-Employed", "O'Brien", "Sme Loan", "3rd Ave", "Agri-Business Loan", "", None]


def test_title_case_keeps_accents_and_is_idempotent(spark):
    once = values(spark, L.title_case, ["torgarøs ÉLISE", "anne-marie MANAGER 3"])
    assert once == ["Torgarøs Élise", "Anne-Marie Manager 3"]
    assert values(spark, L.title_case, once) == once


def test_snake_case_header_names(spark):
    got = values(spark, L.snake_case_name, ["Loan_ID", "Loan Id", "LoanId", "DOB", "LoanProduct", "Days Past Due", "_x__y_"])
    assert got == ["loan_id", "loan_id", "loan_id", "dob", "loan_product", "days_past_due", "x_y"]
    assert values(spark, L.snake_case_name, got) == got


def test_guarded_date(spark):

    def lenient(c):
        return L.guarded_date(c, strict=False)

    got = values(spark, lenient, ["2023-02-03 10:30:00", "2023-2-3", "31/12/1980", "2023-02-30", "n/a", None, ""])
    assert got == [dt.date(2023, 2, 3), None, None, None, None, None, None]


def test_guarded_date_strict_fails_on_impossible_day(spark):
    with pytest.raises(Exception, match="invalid date"):
        values(spark, lambda c: L.guarded_date(c, strict=True), ["2023-02-30"])


def test_to_decimal_rounds_half_away_from_zero(spark):

    def lenient(c):
        return L.to_decimal(c, 12, 2, strict=False)

    got = values(spark, lenient, ["1.005", "-1.005", " 50125.50 ", "1,234.00", "abc", "", None, "123456789012.5"])
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("50125.50"), None, None, None, None, None]


def test_to_decimal_strict_fails_on_overflow(spark):
    with pytest.raises(Exception, match="decimal"):
        values(spark, lambda c: L.to_decimal(c, 6, 2, strict=True), ["10000"])


def test_to_int_rounds_half_to_even_and_reads_booleans(spark):

    def lenient(c):
        return L.to_int(c, strict=False)

    got = values(spark, lenient, ["650.0", "650.5", "651.5", "true", "FALSE", "NA", None, "1.0"])
    assert got == [650, 650, 652, 1, 0, None, None, 1]


def test_cast_failure_reasons(spark):
    got = values(spark, lambda c: L.cast_failure(c, "decimal(6,2)"), ["12.5", "N/A", "99999", None, " 7 "])
    assert got == [None, "not_numeric", "overflow", None, None]
    assert values(spark, lambda c: L.cast_failure(c, "date"), ["2021-02-30", "TBD", "2021-02-28"]) == ["invalid_date", None, None]
    assert values(spark, lambda c: L.cast_failure(c, "int"), ["true", "1e12", "x"]) == [None, "overflow", "not_numeric"]


def test_surrogate_key(spark):
    got = values(spark, L.surrogate_key, ["C1", None])
    assert got == ["1a2ddc2db4693cfd16d534cde5572cc1", "f14cc5cdce0420f4a5a6b6d9d7b85f39"]


def test_gender_label(spark):
    got = values(spark, lambda c: L.gender_label(L.normalize_code(c)), [" male", "FEMALE", "F", "M", None])
    assert got == ["Male", "Female", "Unknown", "Unknown", "Unknown"]


def test_arrears_buckets_exactly_one_set(spark):
    days = ["-1", "0", "0.99", "1", "29.99", "30", "59.99", "60", "400", None]
    df = spark.createDataFrame([(d,) for d in days], "s string").select(L.to_decimal(F.col("s"), 6, 2, False).alias("d"))
    rows = df.select("d", *L.arrears_buckets(F.col("d")), L.arrears_bucket_name(F.col("d")).alias("b")).collect()
    names = [r["b"] for r in rows]
    assert names == ["par_0"] * 3 + ["par_30"] * 2 + ["par_60"] * 2 + ["par_90"] * 2 + ["unknown"]
    for r in rows:
        set_buckets = [b for b in ("par_0", "par_30", "par_60", "par_90") if r[b] is not None]
        assert set_buckets == ([] if r["d"] is None else [r["b"]])


def test_default_status_and_ratios(spark):
    df = spark.createDataFrame(
        [(Decimal("59.99"), Decimal("100.00")), (Decimal("60"), Decimal("0")), (None, None), (Decimal("1"), Decimal("3"))],
        "d decimal(6,2), bal decimal(12,2)",
    )
    rows = df.select(
        L.default_status(F.col("d")).alias("s"),
        L.balance_at_risk_ratio(F.col("d"), F.col("bal")).alias("r"),
        L.round_decimal(L.safe_divide(F.lit(Decimal(1)), F.col("bal"))).alias("q"),
        L.sum_or_zero(F.col("d"), F.col("bal")).alias("z"),
    ).collect()
    assert [r["s"] for r in rows] == [0, 1, 0, 0]
    assert [r["r"] for r in rows] == [Decimal("1.0000"), None, None, Decimal("1.0000")]
    assert [r["q"] for r in rows] == [Decimal("0.0100"), None, None, Decimal("0.3333")]
    assert rows[2]["z"] == 0


def test_observation_cutoff_clamps_to_month_end(spark):
    row = spark.range(1).select(
        L.observation_cutoff("2025-08-31", 6).alias("a"), L.observation_cutoff("2025-02-28", 6).alias("b")
    ).first()
    assert row["a"] == dt.date(2025, 2, 28)
    assert row["b"] == dt.date(2024, 8, 28)


def test_age_in_years_counts_birthday_on_the_day(spark):
    df = spark.createDataFrame(
        [(dt.date(1990, 11, 30),), (dt.date(1990, 12, 1),), (dt.date(2004, 2, 29),)], "b date"
    )
    got = [r[0] for r in df.select(L.age_in_years(F.col("b"), F.lit("2025-11-30").cast("date"))).collect()]
    assert got == [35, 34, 21]
