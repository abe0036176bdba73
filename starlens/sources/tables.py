"""Versioned Parquet tables with atomic writes.

Spark's built-in append exposes files one by one, and its overwrite deletes the old rows before the
new ones exist. Here every write goes to a staging folder and is committed with a single rename:

    <location>/v2/batch=0/   output of the last `replace`
    <location>/v2/batch=1/   a later `append`
    <location>/v2/_kept      after a `rewrite`: manifest of batches retained from earlier versions
    <location>/v1/           superseded, but left intact for concurrent readers

This requires a single writer per table and a file system with atomic folder renames.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructField, StructType

from starlens.operators.rows import last_per_key, union_all
from starlens.sources.storage import StagingFolder, Storage

BATCH_COLUMN = "batch"
COMPACT_AFTER_BATCHES = 32


class Versions:
    """A location whose content is replaced atomically; the highest version is current."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.storage = Storage(spark, location)

    def latest(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return max(self.storage.numbered(self.location, "v"), default=0)

    def current(self) -> str:
        """Return the current version's folder."""
        version = self.latest()
        if version == 0:
            raise FileNotFoundError(f"nothing has been published at {self.location}")
        return f"{self.location}/v{version}"

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a staging folder, published as the next version only if the block succeeds."""
        staging = StagingFolder(self.spark, self.location)
        yield staging.path
        staging.publish(f"{self.location}/v{self.latest() + 1}")


@dataclass(frozen=True)
class StagedBatch:
    """A batch that is written but not yet committed, and so is not visible to readers."""

    draft: StagingFolder
    row_count: int


class Table:
    """A Parquet table with a fixed schema. Writes resolve columns by name.

    `audit` declares audit columns, which are optional on write and hidden by default on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        audit: Sequence[StructField] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = Versions(spark, location)
        self._partition_by = list(partition_by)
        self._audit = list(audit)

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        if self.versions.latest() == 0:
            with self.versions.new() as folder:
                self.versions.storage.make_folder(folder)
        return self

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the committed rows. `extra_columns` may include audit columns and `batch`."""
        discover_partitions = BATCH_COLUMN in extra_columns or bool(self._partition_by)
        read_schema = StructType(
            [*self.schema, *self._audit, StructField(BATCH_COLUMN, LongType())]
        )
        reader = self.spark.read.schema(read_schema).option(
            "recursiveFileLookup", not discover_partitions
        )
        paths_by_version: dict[str, list[str]] = {}
        for folder in self.live_folders():
            paths_by_version.setdefault(folder.split("/")[0], []).append(
                f"{self.location}/{folder}"
            )
        return union_all(
            reader.option("basePath", f"{self.location}/{version}")
            .parquet(*paths)
            .selectExpr(*self.schema.names, *extra_columns)
            for version, paths in paths_by_version.items()
        )

    def live_folders(self) -> list[str]:
        """Return the table's active folders, relative to `location`. All others may be expired."""
        version_path = self.versions.current()
        return [*self._kept_by(version_path).values(), version_path.rpartition("/")[2]]

    def kept_batches(self) -> dict[int, str]:
        """Map batches retained by the last `rewrite` to their folders, relative to `location`."""
        return self._kept_by(self.versions.current())

    def batch_folders(self) -> dict[int, str]:
        """Map every batch ID, in ascending order, to its folder, relative to `location`."""
        version_path = self.versions.current()
        batch_ids = self.versions.storage.numbered(version_path, f"{BATCH_COLUMN}=")
        current_batches = {
            batch_id: f"{version_path.rpartition('/')[2]}/{BATCH_COLUMN}={batch_id}"
            for batch_id in batch_ids
        }
        return self._kept_by(version_path) | current_batches

    def batches(self) -> list[int]:
        return list(self.batch_folders())

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if the table has never been written to."""
        return max(self.batches(), default=-1)

    def stage(self, rows: DataFrame) -> StagedBatch:
        staging = StagingFolder(self.spark, self.location)
        return StagedBatch(staging, self._write(rows, staging.path))

    def read_staged(self, staged: StagedBatch) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staged.draft.path)

    def commit(self, staged: StagedBatch, batch_id: int | None = None) -> int:
        """Commit a staged batch and return its row count. An empty batch is discarded."""
        if staged.row_count == 0:
            staged.draft.drop()
            return 0
        commit_id = self.last_batch() + 1 if batch_id is None else batch_id
        staged.draft.publish(f"{self.versions.current()}/{BATCH_COLUMN}={commit_id}")
        self._changed()
        return staged.row_count

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append rows and return the number written.

        Idempotent if the caller supplies increasing batch IDs: a replayed batch is skipped.
        """
        if batch_id is not None and batch_id <= self.last_batch():
            return 0
        return self.commit(self.stage(rows), batch_id)

    def replace(self, rows: DataFrame, batch_id: int = 0) -> int:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        with self.versions.new() as folder:
            row_count = self._write(
                rows, f"{folder}/{BATCH_COLUMN}={batch_id}", alone=True
            )
        self._changed()
        return row_count

    def rewrite(self, batch_ids: Collection[int], rows: DataFrame) -> None:
        """Replace the given batches with one holding all their rows, updated, plus any new rows.

        The other batches are neither read nor copied.
        """
        retained_folders = [
            folder
            for batch_id, folder in self.batch_folders().items()
            if batch_id not in batch_ids
        ]
        with self.versions.new() as folder:
            self._write(rows, f"{folder}/{BATCH_COLUMN}={self.last_batch() + 1}")
            self.versions.storage.write_text(
                f"{folder}/_kept", "\n".join(retained_folders)
            )
        self._changed()

    def _kept_by(self, version_path: str) -> dict[int, str]:
        manifest = self.versions.storage.read_text(f"{version_path}/_kept") or ""
        return {int(folder.rpartition("=")[2]): folder for folder in manifest.split()}

    def _write(self, rows: DataFrame, path: str, alone: bool = False) -> int:
        """Write a batch and return its row count. `alone` means it replaces all other batches."""
        fields = [
            *self.schema,
            *(field for field in self._audit if field.name in rows.columns),
        ]
        typed_df = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )
        # Count in the final stage of the write, where Spark discards metrics from retried tasks.
        observation = Observation()
        observed_df = typed_df.observe(observation, expr("count(*) AS row_count"))
        observed_df.write.partitionBy(*self._partition_by).parquet(path)
        return observation.get["row_count"]

    def _changed(self) -> None:
        """Post-commit hook for subclasses that need to propagate changes."""


class UpsertTable:
    """A merge-on-read table: writes append changed rows; reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ):
        self._changes = Table(spark, location, schema).create()
        self._keys = keys

    def read(self) -> DataFrame:
        latest_df = last_per_key(
            self._changes.read(BATCH_COLUMN), self._keys, [BATCH_COLUMN]
        )
        return latest_df.select(*self._changes.schema.names)

    def changed_in(self, batch_id: int) -> DataFrame:
        return (
            self._changes.read(BATCH_COLUMN)
            .filter(f"{BATCH_COLUMN} = {batch_id:d}")
            .drop(BATCH_COLUMN)
        )

    def last_batch(self) -> int:
        return self._changes.last_batch()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Batch IDs must increase; a replayed batch is skipped."""
        self._changes.append(rows, batch_id)
        if len(self._changes.batches()) > COMPACT_AFTER_BATCHES:
            self._changes.replace(self.read(), self.last_batch())


def publish_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> Table:
    """Write `rows` to `location`, replacing any earlier version."""
    table = Table(rows.sparkSession, location, rows.schema, partition_by)
    table.replace(rows)
    return table
