"""Erase the personal data of borrowers from a stored warehouse, while their loans stay in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.functions import normalize_code
from loanstar.operators import history, warehouse
from loanstar.plans import refresh
from loanstar.sources.store import TableStore

HISTORY = (refresh.TRANSFORMED, "customer_history")
TABLES = (*[(refresh.STAGING, table) for _, table in refresh.LANDING_FOLDERS], *refresh.WAREHOUSE_TABLES, HISTORY)
PERSONAL_LOAN_COLUMNS = ("customer_id", "officer_note")
SALTS = 16


def without_borrowers(borrowers: DataFrame, erased: DataFrame) -> DataFrame:
    """Staged borrower rows but those of ``erased``."""
    return borrowers.join(erased, normalize_code(borrowers["customer_id"]) == erased["_erased"], "left_anti")


def without_borrowers_of_loans(loans: DataFrame, erased: DataFrame) -> DataFrame:
    """All staged loan rows; those of ``erased`` borrowers say neither whose they are nor what an officer noted.

    Every borrower's loans are spread over ``SALTS`` tasks, as looking up the largest borrowers first would
    write their ids into query plans, which are logged.
    """
    spread = erased.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = (normalize_code(loans["customer_id"]) == spread["_erased"]) & (F.pmod(F.xxhash64(loans["loan_id"]), F.lit(SALTS)) == spread["_salt"])
    marked = loans.join(spread, same, "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_LOAN_COLUMNS else c for c in loans.columns])


def erase_borrowers(spark: SparkSession, store: TableStore, customer_ids: DataFrame, as_of=None, strict: bool = True) -> DataFrame:
    """Erase the borrowers in the column ``customer_id`` of ``customer_ids``, in whatever spelling, from every table.

    Their rows leave the staged borrowers; their staged loans stay without borrower and officer's note.
    The warehouse tables and the borrowers' history are built anew from that. Then the rows of superseded
    versions are dropped from storage, and these versions show the current rows. If a run stops, run it
    again: it ends the same, and erasing twice changes no row. Ids are never logged.

    ``customer_ids`` must not be read from the store, which changes meanwhile. Malformed records that were
    set aside, and the tables of incremental merges, aren't searched. One row per table: its rows
    before and after.
    """
    erased = warehouse.drop_blank_keys(customer_ids.select(normalize_code(F.col("customer_id")).alias("_erased")), "_erased").distinct()
    before = {table: store.row_count(*table) if store.exists(*table) else 0 for table in TABLES}
    rewrite = {"customers": without_borrowers, "loans": without_borrowers_of_loans}
    staged = [store.stage(erase(store.read(refresh.STAGING, name), erased), refresh.STAGING, name) for name, erase in rewrite.items()]
    store.commit_all([(version, None) for version in staged])
    refresh.transform_staged_tables(spark, store, as_of, strict)
    store.replace(history.borrower_history(store.read(refresh.STAGING, "customers")), *HISTORY)
    store.drop_old_rows([table for table in TABLES if table != (refresh.STAGING, "location")])
    rows = [(".".join(table), before[table], store.row_count(*table)) for table in TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
