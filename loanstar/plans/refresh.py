"""Stored builds: load landing CSV folders into staging, rebuild the warehouse, refresh daily.

Every stored table is replaced through :class:`loanstar.sources.store.TableStore`: a build
writes a new version that readers cannot see, and only a complete build is published. A run
stopped at any point therefore leaves each table with its complete old or complete new
contents, and simply running again finishes the job; nothing is appended twice.

* :func:`ingest_portfolio` reads the three landing folders (loans ``fact_db``, borrowers
  ``customer``, branches ``location``), sets malformed records aside and replaces the staging
  tables ``loans``, ``customers`` and ``location``.
* :func:`transform_warehouse` builds the two dimensions and the fact (layer ``transformed``),
  then the mart and the three model datasets (layer ``analytics``) from the just-written
  versions, so each step reads Parquet rather than recomputing its inputs. The mart is stored
  partitioned by ``disbursement_year``; the date-sliced datasets read only their years. All
  seven tables are published together at the end by one commit, so strict casts that fail
  stop the run before any table is replaced, and readers never see a mix of builds.
* :func:`refresh_warehouse` runs both.

Independent builds (the three landing folders; the two dimensions and the fact; the three
datasets) are submitted from separate threads so Spark overlaps their jobs.

Row counts come from the written Parquet files' footers, not from scanning the results again.
Connection strings and credentials are never logged: these jobs log table names and counts only.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanstar.operators import cleaning, datasets, history, lineage, portfolio, warehouse
from loanstar.session import work_dir
from loanstar.sources import csv_folder, database, local_dates, staging
from loanstar.sources.store import StagedVersion, TableStore

log = logging.getLogger(__name__)

# Landing folder -> staging table.
LANDING_FOLDERS = (("fact_db", "loans"), ("customer", "customers"), ("location", "location"))
DATE_COLUMNS = ["disbursement_date", "maturity_date", "delinquency_start_date", "dob", "opened_date"]
STAGING = "staging"
TRANSFORMED = "transformed"
ANALYTICS = "analytics"
WAREHOUSE_TABLES = (
    (TRANSFORMED, "customers"),
    (TRANSFORMED, "location"),
    (TRANSFORMED, "fact_tables"),
    (ANALYTICS, "analytics"),
    (ANALYTICS, "ml_training"),
    (ANALYTICS, "ml_testing"),
    (ANALYTICS, "ml_inference"),
)
MART_PARTITION = ("disbursement_year",)
# The mart's months and their ranks, stored beside its rows.
MONTHS = "months"
# Layer of what an incremental refresh keeps to extend the mart.
INCREMENTAL = "incremental"


@dataclass
class Written:
    """A staged (not yet published) table version and the rows it holds."""
    staged: StagedVersion
    rows: int


def _stage_counted(store: TableStore, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = (), meta=None) -> Written:
    staged = store.stage(df, layer, name, partition_by, meta)
    # Counting a just-written Parquet folder reads only the files' footers, not the rows.
    rows = store.read_staged(staged).count()
    return Written(staged, int(rows))


def _together(*tasks):
    """Run independent Spark jobs from several threads, so the scheduler overlaps them."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def _report(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    return spark.createDataFrame(rows, columns)


def default_store(spark: SparkSession, root: str | None) -> TableStore:
    """A store at ``root``, or under the session's shared work folder when none is given."""
    return TableStore(spark, root or work_dir(spark, "loanstar-warehouse"))


def ingest_portfolio(
    spark: SparkSession, landing_root: str, store: TableStore, on_bad_record: str = "fail", date_formats: tuple[str, ...] = ()
) -> DataFrame:
    """Load the three landing folders into staging tables; report rows stored and set aside.

    ``on_bad_record='fail'`` stops before any table is replaced when a record's field count
    differs from its header's; ``'quarantine'`` stores such records in ``<table>_quarantine``
    with file and line, and loads the rest. Every stored row carries the load's time and id and a
    row id (``loaded_at``, ``_load_id``, ``_row_id``).

    With ``date_formats`` (``dd/MM/yyyy``), the dates of each file whose every date fits one of them are
    stored as ``YYYY-MM-DD``. Otherwise they stay as written.
    """
    return _publish_delivery(spark, store, _stage_delivery(spark, landing_root, store, on_bad_record, date_formats))


def _stage_delivery(
    spark: SparkSession, landing_root: str, store: TableStore, on_bad_record: str, date_formats: tuple[str, ...]
) -> list[tuple[Written, Written]]:
    """Write the rows of the landing folders and the records set aside, without publishing them."""
    if on_bad_record not in ("fail", "quarantine"):
        raise ValueError("on_bad_record must be 'fail' or 'quarantine'")

    load_id, loaded_at = lineage.new_load_id(), dt.datetime.now(dt.timezone.utc)

    def load(folder: str, table: str):
        read = csv_folder.read_csv_folder(spark, landing_root, folder)
        delivered = local_dates.to_iso_dates(read.rows, DATE_COLUMNS, date_formats) if date_formats else read.rows
        rows = _stage_counted(store, lineage.stamp_load(delivered, load_id, loaded_at, table), STAGING, table)
        bad = _stage_counted(store, read.quarantine, STAGING, f"{table}_quarantine")
        first = read.quarantine.orderBy("file_path", "line_no").first() if bad.rows else None
        return folder, rows, bad, first

    staged: list[tuple[Written, Written]] = []
    for folder, rows, bad, first in _together(*[lambda f=f, t=t: load(f, t) for f, t in LANDING_FOLDERS]):
        if on_bad_record == "fail" and bad.rows:
            raise ValueError(
                f"{bad.rows} malformed records in {folder}; first in {first['file_path']} line {first['line_no']}"
            )
        staged.append((rows, bad))
    return staged


def _publish_delivery(spark: SparkSession, store: TableStore, staged: list[tuple[Written, Written]]) -> DataFrame:
    store.commit_all([(w.staged, None) for pair in staged for w in pair])
    for rows, bad in staged:
        log.info("staged %s: %d rows, %d set aside", rows.staged.name, rows.rows, bad.rows)
    return _report(
        spark,
        [(rows.staged.name, rows.rows, bad.rows) for rows, bad in staged],
        "table_name string, row_count bigint, quarantined bigint",
    )


def transform_warehouse(
    spark: SparkSession,
    loans: DataFrame,
    borrowers: DataFrame,
    branches: DataFrame,
    store: TableStore,
    as_of=None,
    strict: bool = True,
) -> DataFrame:
    """Rebuild the seven warehouse tables from staged rows; report the rows stored in each.

    Without ``as_of`` all datasets take the date on which the build starts.
    """
    as_of = as_of or spark.sql("SELECT current_date()").first()[0]
    written: dict[tuple[str, str], Written] = {}

    def stage(df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        written[(layer, name)] = _stage_counted(store, df, layer, name, partition_by)
        return store.read_staged(written[(layer, name)].staged)

    customers, location, fact = _together(
        lambda: stage(warehouse.dim_customers(cleaning.clean_customers(borrowers, strict)), TRANSFORMED, "customers"),
        lambda: stage(warehouse.dim_branches(cleaning.clean_branches(branches, strict)), TRANSFORMED, "location"),
        lambda: stage(warehouse.fact_loans(cleaning.clean_loans(loans, strict)), TRANSFORMED, "fact_tables"),
    )
    mart_rows, months = stage_mart(store, warehouse.star_join(fact, customers, location))
    mart = warehouse.join_month_rank(store.read_staged(mart_rows), store.read_staged(months)).select(*warehouse.MART_COLUMNS)
    written[(ANALYTICS, "analytics")] = Written(mart_rows, store.read_staged(mart_rows).count())
    _together(
        lambda: stage(datasets.training_set(mart, as_of), ANALYTICS, "ml_training"),
        lambda: stage(datasets.testing_set(mart, as_of), ANALYTICS, "ml_testing"),
        lambda: stage(datasets.inference_set(mart), ANALYTICS, "ml_inference"),
    )
    store.commit_all([(months, None), *[(written[key].staged, None) for key in WAREHOUSE_TABLES]])
    log.info("published %s", ", ".join(f"{n}={written[(l, n)].rows}" for l, n in WAREHOUSE_TABLES))
    return _report(
        spark, [(name, written[(layer, name)].rows) for layer, name in WAREHOUSE_TABLES], "table_name string, row_count bigint"
    )


def transform_staged_tables(spark: SparkSession, store: TableStore, as_of=None, strict: bool = True) -> DataFrame:
    """:func:`transform_warehouse` over the staging tables of ``store``."""
    return transform_warehouse(
        spark,
        store.read(STAGING, "loans"),
        store.read(STAGING, "customers"),
        store.read(STAGING, "location"),
        store,
        as_of,
        strict,
    )


def transform_staging_folder(spark: SparkSession, staging_dir: str, store_root: str | None = None, as_of=None, strict: bool = True) -> DataFrame:
    """:func:`transform_warehouse` over a folder of staged tables, stored under ``store_root``."""
    return transform_warehouse(
        spark,
        staging.read_loans(spark, staging_dir),
        staging.read_borrowers(spark, staging_dir),
        staging.read_branches(spark, staging_dir),
        default_store(spark, store_root),
        as_of,
        strict,
    )


def refresh_warehouse(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    as_of=None,
    strict: bool = True,
    on_bad_record: str = "fail",
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Daily refresh: ingest the landing folders, then rebuild every warehouse table.

    Returns the rows stored in each of the three staging and seven warehouse tables, named
    ``<layer>.<table>`` (staging and warehouse both hold a ``customers`` and a ``location``).
    Running it again after a stop, or on the same files, stores the same tables.
    """
    staged = ingest_portfolio(spark, landing_root, store, on_bad_record, date_formats).collect()
    built = transform_staged_tables(spark, store, as_of, strict).collect()
    layer = dict((name, lay) for lay, name in WAREHOUSE_TABLES)
    rows = [(f"{STAGING}.{r['table_name']}", r["row_count"]) for r in staged]
    rows += [(f"{layer[r['table_name']]}.{r['table_name']}", r["row_count"]) for r in built]
    return _report(spark, rows, "table_name string, row_count bigint")


def refresh_if_complete(
    spark: SparkSession,
    landing_root: str,
    store: TableStore,
    min_share: float = 0.9,
    as_of=None,
    strict: bool = True,
    on_bad_record: str = "fail",
    date_formats: tuple[str, ...] = (),
) -> DataFrame:
    """:func:`refresh_warehouse`, unless a landing folder holds far fewer rows than its staging table.

    Below ``min_share`` of the stored rows in any of the three folders the delivery is taken for a
    broken one, and all ten tables stay as they are. One row per staging table: the rows delivered,
    whether the delivery was accepted, and the rows stored now.
    """
    stored = {table: store.row_count(STAGING, table) if store.exists(STAGING, table) else 0 for _, table in LANDING_FOLDERS}
    staged = _stage_delivery(spark, landing_root, store, on_bad_record, date_formats)
    delivered = {rows.staged.name: rows.rows for rows, _ in staged}
    accepted = all(rows >= min_share * stored[table] for table, rows in delivered.items())
    if accepted:
        _publish_delivery(spark, store, staged)
        transform_staged_tables(spark, store, as_of, strict)
    else:
        log.warning("delivery refused: %s", ", ".join(f"{t}={n} of {stored[t]} rows" for t, n in delivered.items()))
    now = delivered if accepted else stored
    rows = [(f"{STAGING}.{table}", delivered[table], accepted, now[table]) for _, table in LANDING_FOLDERS]
    return _report(spark, rows, "table_name string, delivered_rows bigint, accepted boolean, stored_rows bigint")


def deliver_to_database(spark: SparkSession, store: TableStore, url: str, properties: dict | None = None) -> None:
    """Replace the ten database tables (``<layer>.<table>``) with the stored staging and warehouse tables."""
    keys = [(STAGING, table) for _, table in LANDING_FOLDERS] + list(WAREHOUSE_TABLES)
    database.replace_tables(spark, {f"{layer}.{name}": _stored(store, layer, name) for layer, name in keys}, url, properties)
    log.info("delivered %d tables", len(keys))


def refresh_to_database(
    spark: SparkSession, landing_root: str, store: TableStore, url: str, properties: dict | None = None, **options
) -> DataFrame:
    """:func:`refresh_warehouse`, then deliver every table to a database; returns the database's mart.

    The store holds the build until it is complete, so the database is only touched by a good one.
    """
    refresh_warehouse(spark, landing_root, store, **options)
    deliver_to_database(spark, store, url, properties)
    mart = database.read_table(spark, url, f"{ANALYTICS}.analytics", "disbursement_month_rank", properties=properties)
    return database.column_names_lower(mart)


def _stored(store: TableStore, layer: str, name: str) -> DataFrame:
    return read_mart(store) if (layer, name) == (ANALYTICS, "analytics") else store.read(layer, name)


def stage_mart(store: TableStore, joined: DataFrame, old_months: DataFrame | None = None) -> tuple[StagedVersion, StagedVersion]:
    """Write the mart's joined rows, then their months with the ranks, taken from what was written.

    ``old_months`` are those of rows that stay. The mart's marker names the months that belong to it.
    """
    rows = store.stage(joined, ANALYTICS, "analytics", MART_PARTITION)
    found = store.read_staged(rows).select("disbursement_year", "disbursement_month")
    if old_months is not None:
        found = found.unionByName(old_months.select(*found.columns))
    months = store.stage(warehouse.rank_distinct_months(found), ANALYTICS, MONTHS)
    rows.meta[MONTHS] = months.folder
    return rows, months


def read_mart(store: TableStore) -> DataFrame:
    """The stored mart: its rows with the ranks of their months, columns in mart order."""
    marker = store.meta(ANALYTICS, "analytics")
    rows = store.read_segments(ANALYTICS, "analytics", marker["segments"], StructType.fromJson(marker["schema"]))
    months = store.read_segments(ANALYTICS, MONTHS, [marker[MONTHS]])
    return warehouse.join_month_rank(rows, months).select(*warehouse.MART_COLUMNS)


def current_staged_loans(store: TableStore) -> DataFrame:
    """The current version of every loan in the staging table, with the load that delivered it."""
    loans = history.current_loans(store.read(STAGING, "loans"), keep=("_load_id",))
    return loans.select(
        "loan_id", "customer_id", "branch_id", "disbursement_date", "loan_amount", "outstanding_balance", "days_past_due",
        "default_flag", "loaded_at", "_load_id", "source_rows",
    )


def report_stored_portfolio(store: TableStore) -> DataFrame:
    """The portfolio by branch, product and disbursement month, from the stored mart alone."""
    return portfolio.portfolio_pack(read_mart(store))


def publish_partitioned_mart(spark: SparkSession, staging_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the lenient mart partitioned by disbursement year and read it back whole.

    Rows with a NULL year get their own partition. A reader filtering on one year lists and
    scans only that year's folder.
    """
    store = default_store(spark, store_root)
    joined = warehouse.star_join(
        warehouse.fact_loans(cleaning.clean_loans(staging.read_loans(spark, staging_dir), False)),
        warehouse.dim_customers(cleaning.clean_customers(staging.read_borrowers(spark, staging_dir), False)),
        warehouse.dim_branches(cleaning.clean_branches(staging.read_branches(spark, staging_dir), False)),
    )
    store.commit_all([(staged, None) for staged in stage_mart(store, joined)])
    return read_mart(store)


def store_result(
    spark: SparkSession, staging_dir: str, build: Callable[[SparkSession, str], DataFrame], layer: str, name: str, store_root: str | None = None
) -> DataFrame:
    """Build a table from a staging folder, store it as the current version of ``layer.name`` and read it back."""
    store = default_store(spark, store_root)
    store.replace(build(spark, staging_dir), layer, name)
    return store.read(layer, name)
