"""Properties over generated values: idempotent tidying, exclusive buckets, name alignment."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanstar import functions as L
from loanstar.operators.relational import union_by_name

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ -'_é1 \t", max_size=12)), min_size=1, max_size=20)


@SETTINGS
@given(TEXT)
def test_tidying_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(L.title_case(F.col("s")).alias("t"), L.normalize_code(F.col("s")).alias("k"), L.snake_case_name(F.col("s")).alias("n"))
    twice = once.select(L.title_case(F.col("t")).alias("t"), L.normalize_code(F.col("k")).alias("k"), L.snake_case_name(F.col("n")).alias("n"))
    assert once.collect() == twice.collect()


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-500, max_value=9999, places=2, allow_nan=False)), min_size=1, max_size=30))
def test_exactly_one_bucket_when_days_known(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d decimal(6,2)")
    rows = df.select("d", *L.arrears_buckets(F.col("d")), L.default_status(F.col("d")).alias("s")).collect()
    for r in rows:
        set_count = sum(r[b] is not None for b in ("par_0", "par_30", "par_60", "par_90"))
        assert set_count == (0 if r["d"] is None else 1)
        assert r["s"] == (1 if r["d"] is not None and r["d"] >= Decimal(60) else 0)


@SETTINGS
@given(st.permutations(["a", "b", "c"]), st.integers(min_value=0, max_value=2))
def test_union_by_name_aligns_columns(spark, order, drop):
    first = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    kept = [c for i, c in enumerate(order) if i != drop]
    second = first.select(*kept)
    rows = union_by_name([first, second]).orderBy(F.col(order[drop]).asc_nulls_last()).collect()
    assert [tuple(r) for r in rows][0] == (1, 2, 3)
    assert rows[1][order[drop]] is None and all(rows[1][c] == rows[0][c] for c in kept)
