"""CSV landing files, the versioned table store, ingestion and the database round trip."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from loanstar.plans import refresh
from loanstar.sources.store import TableStore

# Made-up landing files: reordered, missing and extra columns, quoting, a byte-order mark,
# carriage returns, empty lines and one record with a field too many.
FILES = {
    "landing/fact_db/a.csv": '﻿loan_id,Customer Id,"Officer Note"\r\nL1, c1 ,"says ""hi"", then\nleaves"\r\nL2,,plain\r\n\r\nL3,c3,x,extra\r\n',
    "landing/fact_db/b.csv": "CustomerId,LoanId\nc4,L4\n\n",
    "landing/customer/c.csv": "customer_id,dob\nC1,1990-01-01\n",
    "landing/location/d.csv": "Branch_ID,region\nB1,north\n",
}


@pytest.fixture()
def landing_root(scratch_dir):
    for rel, text in FILES.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return scratch_dir


def python_csv(text: str) -> list[list[str]]:
    """Brute-force reading with Python's csv module, for comparison."""
    return [row for row in csv.reader(io.StringIO(text.lstrip("﻿"))) if row]


def test_store_replaces_atomically(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace(spark.range(3).toDF("x"), "staging", "t")
    store.replace(spark.range(2).toDF("x"), "staging", "t")
    assert sorted(r[0] for r in store.read("staging", "t").collect()) == [0, 1]
    staged = store.stage(spark.range(10).toDF("x"), "staging", "t")  # written but never committed
    assert store.read("staging", "t").count() == 2
    store.commit(staged)
    assert store.read("staging", "t").count() == 10


@pytest.mark.parametrize("keep", [1, 2, 3])
def test_storage_does_not_grow_with_refreshes(spark, scratch_dir, keep):
    numbers = []
    for n in range(1, 8):
        store = TableStore(spark, scratch_dir, keep)  # knows earlier runs only by what they left
        store.stage(spark.range(100).toDF("x"), "staging", "t")  # a stopped run
        numbers.append(store.replace(spark.range(n).toDF("x"), "staging", "t"))
        assert len(os.listdir(store.table_dir("staging", "t"))) <= max(2, keep)
        assert store.versions("staging", "t") == numbers[-keep:]
    assert [store.read("staging", "t", version=v).count() for v in numbers[-keep:]] == list(range(8 - keep, 8))
    assert len(os.listdir(os.path.join(scratch_dir, "_commits"))) == 2
    with pytest.raises(FileNotFoundError):
        store.read("staging", "t", version=numbers[0])
    with pytest.raises(ValueError):
        TableStore(spark, scratch_dir, keep=0)


def test_a_new_version_spares_the_folders_in_use(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for n in (1, 2, 3):
        store.append(spark.range(n).toDF("x"), "s", "t")
    store.replace(store.read("s", "t"), "s", "t")
    store.append(spark.range(4).toDF("x"), "s", "t")
    assert store.read("s", "t").count() == 10 and len(os.listdir(store.table_dir("s", "t"))) == 4


def test_failed_build_leaves_old_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace(spark.range(3).toDF("x"), "staging", "t")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        store.replace(failing, "staging", "t")
    assert store.read("staging", "t").count() == 3


def test_store_append_reads_all_segments(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append(spark.range(2).toDF("x"), "s", "t", meta={"n": 1})
    store.append(spark.range(3).toDF("x"), "s", "t", meta={"n": 2})
    assert store.read("s", "t").count() == 5
    assert store.meta("s", "t")["n"] == 2


def test_ingest_quarantines_or_fails(spark, landing_root, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    root = os.path.join(landing_root, "landing")
    with pytest.raises(ValueError, match="malformed"):
        refresh.ingest_portfolio(spark, root, store, on_bad_record="fail")
    assert not store.exists("staging", "loans")
    report = {r["table_name"]: (r["row_count"], r["quarantined"]) for r in refresh.ingest_portfolio(spark, root, store, "quarantine").collect()}
    assert report == {"loans": (3, 1), "customers": (1, 0), "location": (1, 0)}
    again = {r["table_name"]: r["row_count"] for r in refresh.ingest_portfolio(spark, root, store, "quarantine").collect()}
    assert again["loans"] == 3 and store.read("staging", "loans").count() == 3


def write_file(root, rel, text):
    os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
    with open(os.path.join(root, rel), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_an_append_reads_the_state_once(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    store.append(spark.range(2).toDF("x"), "s", "t")
    reads, read = [], TableStore._state
    monkeypatch.setattr(TableStore, "_state", lambda self: reads.append(1) or read(self))
    store.append(spark.range(3).toDF("x"), "s", "t")
    assert len(reads) == 1 and store.read("s", "t").count() == 5


def test_dropped_rows_are_in_no_folder(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.append(spark.range(5).toDF("x"), "s", "t")
    store.append(spark.range(5).toDF("x"), "s", "t")
    store.replace(spark.range(3).toDF("x"), "s", "t")
    store.drop_old_rows([("s", "t")])
    assert sorted(store.read_segments("s", "t", [folder]).count() for folder in store.folders("s", "t")) == [0, 0, 3]
    assert [store.read("s", "t", version=v).count() for v in store.versions("s", "t")] == [3, 3]
