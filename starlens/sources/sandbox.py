"""A copy-on-write clone of a warehouse, for testing loads without duplicating its data."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starlens.schema import TABLES, TableSpec
from starlens.sources.storage import new_scratch_path
from starlens.sources.tables import BATCH_COLUMN
from starlens.sources.warehouse import (
    MAX_KEY_MARKER,
    Source,
    Warehouse,
    WarehouseTable,
    open_star_schema,
)

# Empty placeholder batch. Reads include the original's rows while this batch is part of the table.
_INHERITED_BATCH_PATH = f"v1/{BATCH_COLUMN}=0"


class Sandbox(Warehouse):
    """A warehouse in shared scratch space that initially contains all the rows of `original`.

    Inherited rows are read in place. Writes go only to the sandbox.
    """

    def __init__(self, spark: SparkSession, original: Source):
        super().__init__(spark, new_scratch_path(spark, "sandbox"))
        self.original = open_star_schema(spark, original)
        self._tables = {spec: _SandboxTable(self, spec).create() for spec in TABLES}

    def table(self, spec: TableSpec) -> WarehouseTable:
        return self._tables[spec]


class _SandboxTable(WarehouseTable):
    def __init__(self, sandbox: Sandbox, spec: TableSpec):
        super().__init__(sandbox, spec)
        self._original = sandbox.original

    def create(self) -> WarehouseTable:
        self.versions.storage.make_folder(f"{self.location}/{_INHERITED_BATCH_PATH}")
        return self

    def read(self, *extra_columns: str) -> DataFrame:
        df = super().read(*extra_columns)
        if {"v1", _INHERITED_BATCH_PATH}.isdisjoint(self.live_folders()):
            return df
        inherited_df = self._original[self.spec].withColumn(BATCH_COLUMN, lit(0))
        return df.unionByName(inherited_df, allowMissingColumns=True).selectExpr(
            *df.columns
        )

    def largest_key(self) -> int | None:
        """Return the maximum key, caching it in a marker file so the original is scanned once."""
        max_key = super().largest_key()
        marker_path = f"{self.location}/{_INHERITED_BATCH_PATH}/{MAX_KEY_MARKER}"
        if not self.versions.storage.exists(marker_path):
            self.versions.storage.write_text(marker_path, json.dumps(max_key))
        return max_key

    def expose(self, session: SparkSession) -> None:
        self.read().createOrReplaceTempView(self.spec.name)
