"""Erased borrowers are gone from every stored file; their loans stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanstar.functions import normalize_code
from loanstar.plans import erasure, refresh
from loanstar.sources import staging
from loanstar.sources.store import TableStore

AS_OF = "2025-11-30"


def test_erased_borrowers_leave_every_file(spark, small_dir, scratch_dir):
    loans, borrowers = staging.read_loans(spark, small_dir), staging.read_borrowers(spark, small_dir)
    store = TableStore(spark, scratch_dir)
    half = F.pmod(F.xxhash64("loan_id"), F.lit(3))
    store.replace(loans.where(half == 0), "staging", "loans")
    for part in (1, 2):
        store.append(loans.where(half == part), "staging", "loans")
    store.replace(borrowers, "staging", "customers")
    store.replace(staging.read_branches(spark, small_dir), "staging", "location")
    refresh.transform_staged_tables(spark, store, AS_OF, strict=False)

    cleaned = normalize_code(F.col("customer_id"))
    wanted = borrowers.where(cleaned.endswith("7")).select(F.lower("customer_id").alias("customer_id"))
    report = {r[0]: (r[1], r[2]) for r in erasure.erase_borrowers(spark, store, wanted, AS_OF, strict=False).collect()}
    known = {r[0] for r in wanted.select(cleaned).distinct().collect()}
    assert known and len(report) == 11
    left = borrowers.where(~F.coalesce(cleaned.isin(list(known)), F.lit(False))).count()
    assert report["staging.customers"] == (borrowers.count(), left)
    assert report["staging.loans"] == (loans.count(), loans.count())
    assert report["transformed.fact_tables"][0] == report["transformed.fact_tables"][1]
    assert report["analytics.analytics"][1] < report["analytics.analytics"][0]

    hashes = {r[0] for r in spark.createDataFrame([(k,) for k in known], "k string").select(F.md5("k")).collect()}
    for layer, name in erasure.TABLES:
        for folder in store.folders(layer, name):  # superseded versions too
            rows = store.read_segments(layer, name, [folder])
            for column in {"customer_id", "fact_customer_id", "dim_customer_id", "sur_customer_id"} & set(rows.columns):
                found = {r[0] for r in rows.select(F.trim(F.upper(column)) if "sur" not in column else column).distinct().collect()}
                assert not found & (known | hashes), (layer, name, folder, column)
    notes = store.read("staging", "loans").where("customer_id IS NULL AND officer_note IS NOT NULL")
    assert notes.count() == loans.where("customer_id IS NULL AND officer_note IS NOT NULL").count()
    again = erasure.erase_borrowers(spark, store, wanted, AS_OF, strict=False)
    assert again.where("rows_before <> rows_after").count() == 0
