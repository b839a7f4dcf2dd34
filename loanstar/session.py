"""Session helpers: building a session for command-line runs and finding the shared work folder.

Jobs that cut lineage or store intermediate tables use the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder,
so tests and laptop runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "loanstar", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI, as the jobs expect."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). A local
    session without one gets a fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="loanstar-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts])


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder as Parquet and read back, for results that are used more than once."""
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
