"""A folder of stored tables, each replaced atomically by publishing a new version.

Layout::

    <root>/<layer>/<name>/_version=<number>/     rows as Parquet, in a few numbered folders
    <root>/_commits/<0 or 1>/                    the last two states of the store

A state is one small file that says which folders hold each table. A commit writes the next state over
the older of the two, and Spark moves its file into place when it is whole; readers take the newer one.
So a build that replaces several tables publishes all of them or none, and a reader looks at two small
files however long the store has been in use.

A table is written to the lowest folder that its current version doesn't use, over whatever is there.
Full refreshes thus alternate between two folders: the version before the current one stays readable
until the next is written, and rows of superseded or stopped builds, also those of earlier runs, give way.
A version may also *append*: it then reads the folders of the one before and a new one.

A store has one writing application at a time (the scheduled refresh); any number of readers.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
VERSION = "_version"


def _schema(marker: dict) -> StructType | None:
    return StructType.fromJson(marker["schema"]) if "schema" in marker else None


@dataclass
class StagedVersion:
    """A written but not yet visible version of a table."""

    layer: str
    name: str
    folder: str
    meta: dict = field(default_factory=dict)


class TableStore:
    """Stored tables under one root folder, grouped in layers (``staging``, ``transformed``, ...).

    ``keep`` newest versions of a table can be read by number, the current one included. Storage holds
    two of them at least, because a new one is written before the current one goes.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        if keep < 1:
            raise ValueError("the current version always stays: keep must be at least 1")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep

    def table_dir(self, layer: str, name: str) -> str:
        """Folder holding every version of a table."""
        return f"{self.root}/{layer}/{name}"

    def version_dir(self, layer: str, name: str, folder: str) -> str:
        """One of the folders that versions of a table are written to."""
        return f"{self.table_dir(layer, name)}/{VERSION}={folder}"

    def _state(self) -> dict:
        """The newest state: its ``number`` and the kept versions of each table, newest last."""
        try:
            lines = self.spark.read.option("ignoreMissingFiles", True).text(f"{self.root}/{COMMITS}/*/part-*").collect()
        except AnalysisException:
            lines = []
        return max((json.loads(line["value"]) for line in lines), key=lambda state: state["number"], default={"number": 0, "tables": {}})

    def _versions(self, layer: str, name: str) -> list[dict]:
        return self._state()["tables"].get(f"{layer}.{name}", [])

    def stage(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        meta: dict | None = None,
        folder: str | None = None,
    ) -> StagedVersion:
        """Write ``df`` as a new, not yet visible version. A table has one such version at a time.

        ``folder`` names one that the current version doesn't use, in place of the lowest.

        With ``partition_by`` the rows are first brought together by partition value, so that not every
        task writes a small file for every value. Adaptive execution splits large values into tasks of
        its advisory size and merges small ones; keep it on for this.
        """
        folder = folder or self._free_folder(self._versions(layer, name))
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_dir(layer, name, folder))
        # Without rows a partitioned write leaves no file that could tell the columns.
        schema = {"schema": df.schema.jsonValue()} if partition_by else {}
        return StagedVersion(layer, name, folder, {**schema, **(meta or {})})

    def _free_folder(self, versions: list[dict]) -> str:
        """The lowest folder that no version uses which stays after the next commit."""
        used = {folder for version in versions[-max(1, self.keep - 1) :] for folder in version["segments"]}
        return next(str(n) for n in count() if str(n) not in used)

    def commit(self, staged: StagedVersion, segments: list[str] | None = None) -> int:
        """Make a staged version the current one; returns its number.

        ``segments`` lists the folders the table reads (default: the staged one only).
        """
        return self.commit_all([(staged, segments)])

    def commit_all(self, versions: list[tuple[StagedVersion, list[str] | None]]) -> int:
        """Publish several staged versions in one step: all of them, or none. They share a number."""
        return self._publish(self._state(), versions)

    def _publish(self, state: dict, versions: list[tuple[StagedVersion, list[str] | None]]) -> int:
        number, tables = state["number"] + 1, state["tables"]
        for staged, segments in versions:
            table = f"{staged.layer}.{staged.name}"
            current = {**staged.meta, "version": number, "segments": segments or [staged.folder]}
            tables[table] = [*tables.get(table, []), current][-self.keep :]
        self._write_state(number, tables)
        return number

    def _write_state(self, number: int, tables: dict) -> None:
        line = json.dumps({"number": number, "tables": tables}, sort_keys=True)
        # A literal, because rows made in Python would start a Python worker for every commit.
        written = self.spark.range(1).coalesce(1).select(F.lit(line).alias("value"))
        written.write.mode("overwrite").text(f"{self.root}/{COMMITS}/{number % 2}")

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        meta: dict | None = None,
    ) -> int:
        """Write and publish a new version in one call; returns its number."""
        return self.commit(self.stage(df, layer, name, partition_by, meta))

    def append(self, df: DataFrame, layer: str, name: str, meta: dict | None = None) -> int:
        """Publish a version holding the current rows plus ``df``'s rows (a new folder only)."""
        state = self._state()
        versions = state["tables"].get(f"{layer}.{name}", [])
        staged = self.stage(df, layer, name, meta=meta, folder=self._free_folder(versions))
        return self._publish(state, [(staged, (versions[-1]["segments"] if versions else []) + [staged.folder])])

    def drop_old_rows(self, tables: list[tuple[str, str]]) -> None:
        """Leave no row of the tables in storage but their current ones, which earlier versions then show too."""
        state = self._state()
        for layer, name in tables:
            versions = state["tables"][f"{layer}.{name}"]
            versions[:] = [{**versions[-1], "version": version["version"]} for version in versions]
        self._write_state(state["number"] + 1, state["tables"])
        for layer, name in tables:
            current = state["tables"][f"{layer}.{name}"][-1]
            nothing = self.read_segments(layer, name, current["segments"], _schema(current)).limit(0)
            for folder in sorted(self.folders(layer, name) - set(current["segments"])):
                self.stage(nothing, layer, name, folder=folder)

    def versions(self, layer: str, name: str) -> list[int]:
        """The versions that can be read, oldest first."""
        return [version["version"] for version in self._versions(layer, name)]

    def current_version(self, layer: str, name: str) -> int | None:
        """The newest committed version, or None before the first commit."""
        return self.meta(layer, name).get("version")

    def meta(self, layer: str, name: str, version: int | None = None) -> dict:
        """What was recorded with a version (the current one by default); empty without one."""
        found = [v for v in self._versions(layer, name) if version in (None, v["version"])]
        return found[-1] if found else {}

    def segments(self, layer: str, name: str) -> list[str]:
        """The folders that the current version reads."""
        return self.meta(layer, name).get("segments", [])

    def folders(self, layer: str, name: str) -> set[str]:
        """Every folder of a table that holds rows, whether or not a version still reads it."""
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.table_dir(layer, name))
        except AnalysisException:
            return set()
        return {row[0] for row in files.select(F.regexp_extract("path", f"/{VERSION}=([^/]+)/", 1)).distinct().collect()}

    def exists(self, layer: str, name: str) -> bool:
        """True once a version of the table has been committed."""
        return bool(self.segments(layer, name))

    def read(self, layer: str, name: str, schema=None, version: int | None = None) -> DataFrame:
        """A table's current version, or the one named."""
        marker = self.meta(layer, name, version)
        if not marker:
            raise FileNotFoundError(f"no such version of {layer}.{name} under {self.root}")
        return self.read_segments(layer, name, marker["segments"], schema or _schema(marker))

    def read_staged(self, staged: StagedVersion) -> DataFrame:
        """The rows of a version that is not published yet."""
        return self.read_segments(staged.layer, staged.name, [staged.folder], _schema(staged.meta))

    def read_segments(self, layer: str, name: str, segments: list[str], schema=None) -> DataFrame:
        """The rows of the folders named, as one table."""
        reader = self.spark.read.option("basePath", self.table_dir(layer, name))
        if schema is not None:
            reader = reader.schema(schema)
        elif len(segments) > 1:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(*[self.version_dir(layer, name, s) for s in segments]).drop(VERSION)

    def row_count(self, layer: str, name: str) -> int:
        """Rows of the current version."""
        return self.read(layer, name).count()
