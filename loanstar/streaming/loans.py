"""Structured Streaming jobs over staged loan rows arriving as files.

Staged loan rows arrive as Parquet files in a watched folder, in any order and batches of any
size. Every job keeps its progress in a checkpoint folder; stopping it at any point and starting
it again with the same checkpoint neither loses nor repeats a row.

Stateful jobs keep their state in Spark's state store (a streaming ``groupBy``), emit only the keys a
micro-batch changed, and hand those to an idempotent sink:
:class:`ChangelogTable` appends each micro-batch's rows once (a batch replayed after a restart
is recognised by its id and skipped) and reads the newest row per key.
The cost of a micro-batch therefore follows the rows it changed, not the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanstar.functions import utc_date
from loanstar.operators import cleaning, current_state, warehouse
from loanstar.sources.store import TableStore

BATCH = "batch_id"
CHANGES = "changes"
LOG = "log"


class ChangelogTable:
    """A keyed table kept as one appended segment per micro-batch.

    Built on :class:`TableStore`: each micro-batch's rows are written as a new segment and
    published together with the batch id in the table's commit marker. Batch ids only grow, so a batch
    replayed after a restart is no newer than the published id and is skipped: nothing is written twice.

    Rows fold per key either to the newest one (``fold="latest"``) or to their sum
    (``fold="sum"``, for counters). Once more than ``compact_after`` segments accumulate, the
    folded rows are written as one new segment, so reads stay proportional to the keys, not to
    the history of micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], fold: str = "latest", compact_after: int = 32):
        if fold not in ("latest", "sum"):
            raise ValueError("fold must be 'latest' or 'sum'")
        self.spark = spark
        self.store = TableStore(spark, path)
        self.keys = keys
        self.fold = fold
        self.compact_after = compact_after

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows once."""
        meta = self.store.meta(CHANGES, LOG)
        if batch_id <= meta.get("last_batch", -1):
            return
        self.store.append(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), CHANGES, LOG, meta={"last_batch": batch_id})
        if len(meta.get("segments", [])) + 1 > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Replace the accumulated segments by their folded rows (one segment)."""
        meta = self.store.meta(CHANGES, LOG)
        folded = self._folded(self.store.read(CHANGES, LOG))
        self.store.replace(folded, CHANGES, LOG, meta={"last_batch": meta["last_batch"]})

    def _folded(self, df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in self.keys and c != BATCH]
        if self.fold == "sum":
            return df.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values], F.max(BATCH).alias(BATCH))
        newest = F.max_by(F.struct(*[F.col(c) for c in values], F.col(BATCH)), F.col(BATCH)).alias("_row")
        return df.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values + [BATCH]])

    def changes(self) -> DataFrame | None:
        """Every stored row with its batch id, or None before the first write."""
        return self.store.read(CHANGES, LOG) if self.store.exists(CHANGES, LOG) else None

    def latest(self) -> DataFrame | None:
        """The folded row of every key, or None before the first write."""
        df = self.changes()
        return None if df is None else self._folded(df).drop(BATCH)


def loan_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Staged loan rows as a stream of Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restartable run)."""
    query: StreamingQuery = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# Cleaned fact rows, appended ---------------------------------------------------------------------


def clean_fact_stream(stream: DataFrame) -> DataFrame:
    """Each arriving staged row cleaned (lenient) and shaped as a fact row; blank keys dropped."""
    return warehouse.fact_loans(cleaning.clean_loans(stream, strict=False))


def append_fact(stream: DataFrame, fact_path: str, checkpoint: str) -> None:
    """Append cleaned fact rows to a Parquet table; the file sink's log makes it exactly-once."""
    _run(clean_fact_stream(stream).writeStream.format("parquet").option("path", fact_path).outputMode("append"), checkpoint)


# Current state per loan ------------------------------------------------------------------------


def latest_state_updates(stream: DataFrame) -> DataFrame:
    """Per loan: its newest version so far and its row count, as a streaming aggregation."""
    versions = current_state.cleaned_loan_versions(stream)
    payload = current_state.LATEST_LOAN_COLUMNS + ("filename",)
    return current_state.latest_by_key(versions, "loan_id", payload, count_col="source_rows")


def _foreach(updates: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    _run(updates.writeStream.outputMode("update").foreachBatch(handler), checkpoint)


def run_latest_state(stream: DataFrame, state: ChangelogTable, checkpoint: str) -> None:
    """Keep the stored current state of every loan up to date."""
    _foreach(latest_state_updates(stream), lambda df, batch_id: state.write(df, batch_id), checkpoint)


def read_latest_state(state: ChangelogTable) -> DataFrame:
    """The current state of every loan, in report columns."""
    return state.latest().select(*current_state.LATEST_LOAN_COLUMNS, F.col("source_rows").cast("bigint"))


# Live defaults per branch -----------------------------------------------------------------------


def _branch_counts(loans: DataFrame, sign: int) -> DataFrame:
    """One row per current loan with a branch: ``sign`` for the loan, and for its default if it has one."""
    in_default = F.coalesce(F.col("days_past_due") >= 60, F.lit(False))
    return loans.where(F.col("branch_id") != "").select(
        "branch_id", F.lit(sign).cast("bigint").alias("loans"), F.when(in_default, sign).otherwise(0).cast("bigint").alias("default_loans")
    )


def run_branch_default_monitor(stream: DataFrame, loan_state: ChangelogTable, branch_deltas: ChangelogTable, checkpoint: str) -> None:
    """Maintain per-branch counts of current loans and of those in default.

    A streaming aggregate keeps each loan's current version. For the loans a micro-batch touched, the
    row stored before is taken off its branch and the new one is added, so a correction taking a loan
    out of default lowers the count. Only the sums of the branches touched are stored. They are stored
    before the loans: a batch replayed in between finds the same old rows and adds nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("loan_id", "branch_id", "days_past_due").persist()
        moves = _branch_counts(batch, 1)
        known = loan_state.latest()
        if known is not None:
            moves = moves.unionByName(_branch_counts(known.join(batch.select("loan_id"), "loan_id", "left_semi"), -1))
        totals = moves.groupBy("branch_id").agg(F.sum("loans").alias("loans"), F.sum("default_loans").alias("default_loans"))
        branch_deltas.write(totals.where("loans <> 0 OR default_loans <> 0"), batch_id)
        loan_state.write(batch, batch_id)
        batch.unpersist()

    _foreach(latest_state_updates(stream), handle, checkpoint)


def read_branch_defaults(branch_deltas: ChangelogTable) -> DataFrame:
    """Current loans and loans in default per branch (the deltas summed; needs ``fold="sum"``)."""
    sums = branch_deltas.latest().select(
        "branch_id", F.col("loans").cast("bigint").alias("loans"), F.col("default_loans").cast("bigint").alias("default_loans")
    )
    return sums.where(F.col("loans") > 0)


# Daily load totals ------------------------------------------------------------------------------


def daily_pair_updates(stream: DataFrame) -> DataFrame:
    """Per (load day, cleaned loan key): rows and amount disbursed so far."""
    clean = cleaning.clean_loans(stream, strict=False, keep=("loaded_at",))
    key = F.coalesce(F.col("loan_id"), F.lit(""))
    return clean.groupBy(utc_date(F.col("loaded_at")).alias("load_date"), key.alias("loan_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("loan_amount").alias("disbursed")
    )


def run_daily_totals(stream: DataFrame, pairs: ChangelogTable, checkpoint: str) -> None:
    """Count rows per load day in that day, however late they arrive (no watermark drops them)."""
    _foreach(daily_pair_updates(stream), lambda df, batch_id: pairs.write(df, batch_id), checkpoint)


def read_daily_totals(pairs: ChangelogTable) -> DataFrame:
    """Rows, distinct loans and amount disbursed per load day."""
    latest = pairs.latest()
    return latest.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.when(F.col("loan_key") != "", True)).cast("bigint").alias("loans"),
        F.coalesce(F.sum("disbursed"), F.lit(0)).cast("decimal(22,2)").alias("disbursed"),
    )


# Arrears alerts -----------------------------------------------------------------------------------


def first_arrears(stream: DataFrame, threshold: int) -> DataFrame:
    """Per loan, the earliest load time of a row with ``threshold`` days past due or more, and the most days at that time.

    ``is_new`` tells that no earlier micro-batch had such a row. All rows of a micro-batch share its
    timestamp, which a replay repeats, so a loan is new while the first and the last one are the same.
    """
    clean = cleaning.clean_loans(stream, strict=False, keep=("loaded_at",))
    hits = clean.where((F.col("days_past_due") >= threshold) & (F.col("loan_id") != ""))
    earliest = F.min(F.struct(F.col("loaded_at").isNull().alias("undated"), "loaded_at", (-F.col("days_past_due")).alias("days")))
    seen = hits.withColumn("seen_at", F.current_timestamp())
    return seen.groupBy("loan_id").agg(earliest.alias("first"), (F.min("seen_at") == F.max("seen_at")).alias("is_new")).select(
        "loan_id", F.col("first.loaded_at").alias("alert_loaded_at"), (-F.col("first.days")).cast("decimal(6,2)").alias("days_past_due"), "is_new"
    )


def run_arrears_alerts(stream: DataFrame, alert_state: ChangelogTable, alerts: ChangelogTable, checkpoint: str, threshold: int = 60) -> None:
    """Emit one alert per loan the first time it reaches ``threshold`` days; keep the corrected first time.

    Each micro-batch sends the loans that no earlier one has alerted, then stores the first load time of
    all loans it touched. A batch replayed in between sends nothing again. Stored rows are never read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts.write(batch.where("is_new").drop("is_new"), batch_id)
        alert_state.write(batch.drop("is_new"), batch_id)
        batch.unpersist()

    _foreach(first_arrears(stream, threshold), handle, checkpoint)


def read_alerts(alert_state: ChangelogTable) -> DataFrame:
    """One row per alerted loan, with its (corrected) first alert time."""
    return alert_state.latest().select("loan_id", "alert_loaded_at", "days_past_due")
