"""Take files that were delivered by mistake back out of a stored warehouse.

Everything ends as if the files had never been loaded: a loan that they corrected is back at its
previous version, and one found only in them is gone. Delivered again later, they load like new files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.plans import incremental, refresh
from loanstar.sources.store import TableStore


def withdraw_files(spark: SparkSession, store: TableStore, files: Mapping[str, list[str]], as_of=None, strict: bool = True) -> DataFrame:
    """Remove ``files`` (the ``filename`` values for each staging table) from every stored table.

    The staging tables and the current loans change together in one commit; the warehouse tables are then
    rebuilt from them and published together. A withdrawal that was stopped in between is finished by
    running it again, and repeating a finished one changes no row. Returns the rows stored in each
    warehouse table.
    """
    staged = []
    for table, names in files.items():
        rows = store.read(refresh.STAGING, table)
        if names:
            staged.append(store.stage(rows.where(~F.coalesce(F.col("filename").isin(names), F.lit(False))), refresh.STAGING, table))
        if names and table == "loans" and store.exists(incremental.CURRENT, table):
            staged.append(incremental.stage_without_batches(store, rows, names))
    store.commit_all([(version, None) for version in staged])
    return refresh.transform_staged_tables(spark, store, as_of, strict)
