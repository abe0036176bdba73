"""The six star schema tables, as DataFrames for reporting and as a warehouse for loading."""

from __future__ import annotations

import io
import json
from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from starlens.operators.keys import prefilter_by_keys
from starlens.operators.rows import union_all
from starlens.schema import (
    DATES,
    DOCTORS,
    PRODUCTS,
    REPS,
    SALES,
    TABLES,
    TERRITORIES,
    TableSpec,
)
from starlens.session import map_concurrently, create_local_df
from starlens.sources.storage import Storage, without_wildcards
from starlens.sources.tables import BATCH_COLUMN, Table

# Row lineage: the source delivery, that delivery's high-water mark, and the last merge action.
AUDIT_COLUMNS = (
    StructField("loaded_in", IntegerType()),
    StructField("mark_before", LongType()),
    StructField("action", StringType()),
)

# Marker file in each batch that records the whole table's maximum key, including that batch.
MAX_KEY_MARKER = "_largest_key"

# Per-table folder with a zero-row Parquet file, so that SQL can infer an empty table's schema.
_BLANK = "blank"

_CONSTRAINT_KEYS = ("max_length", "required", "refers_to")


class StarSchema:
    """The star schema tables as DataFrames. Each is opened on first access and then reused."""

    def __init__(
        self,
        open_table: Callable[[TableSpec], DataFrame],
        get_max_sale_id: Callable[[], int | None] | None = None,
    ):
        self._open_table = open_table
        self._last_sale_id = get_max_sale_id or (
            lambda: self.sales.agg(F.max("sale_id")).first()[0]
        )
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> StarSchema:
        """Build a star schema from existing DataFrames, keyed by table name."""
        return cls(lambda spec: tables[spec.name])

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open_table(spec)
        return self._opened[spec.name]

    dates = property(lambda self: self[DATES])
    reps = property(lambda self: self[REPS])
    doctors = property(lambda self: self[DOCTORS])
    products = property(lambda self: self[PRODUCTS])
    territories = property(lambda self: self[TERRITORIES])
    sales = property(lambda self: self[SALES])

    @cached_property
    def high_water_mark(self) -> int:
        """The maximum `sale_id`, or 0 if there are no sales. A warehouse needs no scan for this."""
        return self._last_sale_id() or 0

    def dated_sales(self) -> DataFrame:
        """Inner join sales to the date dimension to add the `date` column."""
        return self.sales.join(self.dates.select("date_key", "date"), "date_key")


# Report input: a star schema, a warehouse or its location, or a snapshot of `<table>.parquet`.
type Source = StarSchema | Warehouse | str

# The warehouse whose tables are registered as temp views in each session.
_registered_warehouses: dict[SparkSession, Warehouse | None] = {}


def snapshot_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def find_warehouse(spark: SparkSession, source: Source) -> Warehouse | None:
    """Resolve a source to a warehouse, or return None for a star schema or a snapshot."""
    if isinstance(source, (Warehouse, StarSchema)):
        return source if isinstance(source, Warehouse) else None
    storage = Storage(spark, str(source))
    for spec in TABLES:
        if storage.exists(snapshot_path(source, spec.name)):
            return None
        if storage.exists(f"{source}/{spec.name}"):
            return Warehouse(spark, source)
    return None


def open_star_schema(spark: SparkSession, source: Source) -> StarSchema:
    """Open any source as a star schema. Only the tables that a job uses need to exist."""
    if isinstance(source, StarSchema):
        return source
    if warehouse := find_warehouse(spark, source):
        return warehouse.star()
    storage = Storage(spark, str(source))

    def open_table(spec: TableSpec) -> DataFrame:
        path = snapshot_path(source, spec.name)
        if not storage.exists(path):
            raise FileNotFoundError(f"{source} has no table {spec.name}")
        return spark.read.schema(spec.ddl).parquet(path)

    return StarSchema(open_table)


def expose_tables(spark: SparkSession, source: Source) -> None:
    """Register the six tables as temp views. Warehouse views reflect every load, by any writer."""
    warehouse = _registered_warehouses[spark] = find_warehouse(spark, source)
    star = open_star_schema(spark, source)
    for spec in TABLES:
        if warehouse:
            warehouse.table(spec).expose(spark)
        else:
            star[spec].createOrReplaceTempView(spec.name)


class WarehouseTable(Table):
    """A warehouse table that keeps the session's catalog and temp views in sync."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        location = f"{warehouse.location}/{spec.name}"
        super().__init__(warehouse.spark, location, spec.ddl, audit=AUDIT_COLUMNS)
        self.spec = spec
        self._warehouse = warehouse
        self.sql_name = warehouse.database and f"{warehouse.database}.{spec.name}"

    def create(self) -> WarehouseTable:
        super().create()
        schema_file = f"{self.location}/{_BLANK}/columns.parquet"
        if not self.versions.storage.exists(schema_file):
            pq.write_table(
                to_arrow_schema(self.schema).empty_table(), buffer := io.BytesIO()
            )
            self.versions.storage.write_bytes(schema_file, buffer.getvalue())
        if self._registered():
            # A job may have replaced the table and crashed before updating the catalog.
            self._update_catalog()
        elif self.sql_name:
            self.spark.catalog.createTable(
                self.sql_name,
                self._pattern(self.live_folders()),
                "parquet",
                self._schema_with_constraints(),
                self._description(),
                recursiveFileLookup="true",
            )
        return self

    def largest_key(self) -> int | None:
        """Return the maximum key, or None. Scans only if the latest batch has no marker file."""
        folders = self.batch_folders()
        if not folders:
            return None
        latest_batch_path = f"{self.location}/{folders[max(folders)]}"
        marker = self.versions.storage.read_text(
            f"{latest_batch_path}/{MAX_KEY_MARKER}"
        )
        return (
            json.loads(marker)
            if marker
            else self.read().agg(F.max(self.spec.key)).first()[0]
        )

    def among(self, keys_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cheaply prefilter the table to a superset of the rows whose key is in `keys_df`."""
        return prefilter_by_keys(
            self.read(*extra_columns), keys_df, self.spec.key, self.largest_key() or 0
        )

    def expose(self, session: SparkSession) -> None:
        """Register a temp view. It is defined in SQL, so its files are relisted on every read."""
        batch_glob = f"v{self.versions.latest()}/{BATCH_COLUMN}=*"
        path_glob = self._pattern([_BLANK, batch_glob, *self.kept_batches().values()])
        session.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self.spec.name} AS "
            f"SELECT {', '.join(self.spec.columns)} FROM parquet.`{path_glob.replace('`', '``')}`"
        )

    def _write(self, rows: DataFrame, path: str, alone: bool = False) -> int:
        observation = Observation()
        max_key_expr = expr(f"max(bigint({self.spec.key})) AS key")
        row_count = super()._write(rows.observe(observation, max_key_expr), path)
        max_keys = {observation.get["key"], None if alone else self.largest_key()} - {
            None
        }
        marker = json.dumps(max(max_keys, default=None))
        self.versions.storage.write_text(f"{path}/{MAX_KEY_MARKER}", marker)
        return row_count

    def _pattern(self, folders: list[str]) -> str:
        root = without_wildcards(self.versions.storage.full_name(self.location))
        return (
            f"{root}/{folders[0]}"
            if len(folders) == 1
            else f"{root}/{{{','.join(folders)}}}"
        )

    def _description(self) -> str:
        return f"Kept by Starlens at {self.versions.storage.full_name(self.location)}"

    def _registered(self) -> bool:
        if not self.sql_name or not self.spark.catalog.tableExists(self.sql_name):
            return False
        if (
            self.spark.catalog.getTable(self.sql_name).description
            != self._description()
        ):
            raise ValueError(
                f"{self.sql_name} is in the catalog but is not this warehouse's table"
            )
        return True

    def _schema_with_constraints(self) -> StructType:
        schema = StructType()
        for field, column in zip(self.spec.fields, self.schema, strict=True):
            constraints = {
                k: v for k, v in asdict(field).items() if k in _CONSTRAINT_KEYS and v
            }
            schema.add(field.name, column.dataType, metadata=constraints)
        return schema

    def _update_catalog(self) -> None:
        location_literal = _sql_string_literal(self._pattern(self.live_folders()))
        self.spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION {location_literal}")
        self.spark.catalog.refreshTable(self.sql_name)

    def _changed(self) -> None:
        if self._registered():
            self._update_catalog()
        for session, warehouse in list(_registered_warehouses.items()):
            is_active = warehouse and session.sparkContext is self.spark.sparkContext
            if is_active and warehouse.full_name == self._warehouse.full_name:
                warehouse.table(self.spec).expose(session)


class Warehouse:
    """The six tables under one folder, also registered in the catalog if `database` is given."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        if database is not None and not database.isidentifier():
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.database = database

    @cached_property
    def full_name(self) -> str:
        """The fully qualified warehouse location."""
        return Storage(self.spark, self.location).full_name(self.location)

    def table(self, spec: TableSpec) -> WarehouseTable:
        return WarehouseTable(self, spec)

    def star(self) -> StarSchema:
        return StarSchema(
            lambda spec: self.table(spec).read(),
            lambda: self.table(SALES).largest_key(),
        )

    def create_tables(self) -> Warehouse:
        """Create the database and any missing tables. Existing tables keep their rows."""
        if self.database:
            # Dropping a database empties its folder, so that folder must not hold the tables.
            location_literal = _sql_string_literal(f"{self.full_name}/_database")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location_literal}"
            )
        for spec in TABLES:
            self.table(spec).create()
        return self

    def copy_from(
        self, source: Source, specs: tuple[TableSpec, ...] = TABLES
    ) -> dict[str, int]:
        """Overwrite tables from another source, without validation, and return their row counts."""
        star = open_star_schema(self.spark, source)
        counts = map_concurrently(
            self.spark, lambda spec: self.table(spec).replace(star[spec]), specs
        )
        return {spec.name: count for spec, count in zip(specs, counts, strict=True)}

    def control_totals(self) -> DataFrame:
        """Return reconciliation totals per table: row count, key statistics and sales amounts."""

        def sum_or_null(spec: TableSpec, column: str) -> str:
            return f"double({f'sum({column})' if column in spec.columns else 'NULL'})"

        return union_all(
            self.table(spec)
            .read()
            .selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {spec.key}) AS distinct_keys",
                f"coalesce(max({spec.key}), 0) AS max_key",
                f"{sum_or_null(spec, 'revenue')} AS total_revenue",
                f"{sum_or_null(spec, 'marketing_spend')} AS total_marketing",
            )
            for spec in TABLES
        )

    def describe(self) -> DataFrame:
        """Return one row per column with its catalog metadata and its table's row count."""
        if not self.database:
            raise ValueError("only a warehouse with a database name is in the catalog")
        tables = {
            spec.name: self.spark.table(self.table(spec).sql_name) for spec in TABLES
        }
        columns_df = create_local_df(
            self.spark,
            (
                (
                    name,
                    column.name,
                    position,
                    column.dataType.simpleString(),
                    column.metadata.get("max_length"),
                    column.metadata.get("required", False),
                    column.metadata.get("refers_to"),
                )
                for name, df in tables.items()
                for position, column in enumerate(df.schema, start=1)
            ),
            "table_name string, column_name string, position int, data_type string, "
            "max_length int, required boolean, refers_to string",
        )
        counts_df = union_all(
            df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        )
        return columns_df.join(counts_df, "table_name")


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
