"""Streaming ingestion and validation of deliveries.

These jobs are stateless. They deduplicate against the keys already in the target table, so
duplicates are detected however late they arrive, and replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from starlens.loading.lenient import Quarantine, append_new
from starlens.quality.constraints import validate_dimension_rows, validate_sales
from starlens.schema import SALES
from starlens.session import run_concurrently
from starlens.sources.csv_files import CsvRules
from starlens.sources.storage import materialize
from starlens.sources.tables import Table
from starlens.sources.warehouse import Source, WarehouseTable, open_star_schema
from starlens.streaming.plumbing import start_delivery_stream


class ContinuousLoad:
    """Insert the first valid line for each new key into a table, and quarantine invalid lines.

    Loading sales requires `dimensions` for foreign key validation. If given as a location, the
    dimensions are reopened for every batch.
    """

    def __init__(
        self, table: WarehouseTable, location: str, dimensions: Source | None = None
    ):
        if table.spec is SALES and dimensions is None:
            raise ValueError("loading sales needs the dimensions that they refer to")
        self.table = table
        self.quarantine = Quarantine(
            table.spark, f"{location}/quarantine", table.spec
        ).create()
        self._location = location
        self._dimensions = dimensions

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        rules: CsvRules = CsvRules(),
    ) -> StreamingQuery:
        spark, spec = self.table.spark, self.table.spec
        return start_delivery_stream(
            spark, inbox, spec, self.load_batch, self._location, trigger_interval, rules
        )

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, spec = self.table.spark, self.table.spec
        validated_df = materialize(
            validate_sales(batch_df, open_star_schema(spark, self._dimensions))
            if spec is SALES
            else validate_dimension_rows(batch_df, spec)
        )
        run_concurrently(
            spark,
            lambda: self.quarantine.append(Quarantine.entries(validated_df), batch_id),
            lambda: append_new(self.table, validated_df),
        )


class DeliveryMonitor:
    """Running data quality counts for each delivery's sales file, validated against `warehouse`."""

    # Maps each metric to its SQL predicate. A line may match several predicates.
    TESTS = {
        "line_count": "true",
        "null_id_lines": "sale_id IS NULL",
        "below_mark_lines": "sale_id <= mark",
        "misfit_lines": "misfit",
        "unknown_key_lines": "unknown_key",
    }

    def __init__(self, spark: SparkSession, warehouse: Source, location: str):
        self._spark = spark
        self._warehouse = warehouse
        self._location = location
        schema = ", ".join(
            ["delivery_no int", *(f"{name} bigint" for name in self.TESTS)]
        )
        self._batch_counts = Table(spark, f"{location}/counts", schema).create()

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        rules: CsvRules = CsvRules(),
    ) -> StreamingQuery:
        spark, location = self._spark, self._location
        return start_delivery_stream(
            spark, inbox, SALES, self.count_batch, location, trigger_interval, rules
        )

    def count_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        star = open_star_schema(self._spark, self._warehouse)
        counts_df = (
            validate_sales(batch_df, star)
            .withColumn("mark", lit(star.high_water_mark))
            .groupBy("delivery_no")
            .agg(
                *(
                    expr(f"count_if({predicate}) AS {name}")
                    for name, predicate in self.TESTS.items()
                )
            )
        )
        self._batch_counts.append(counts_df, batch_id)

    def read(self) -> DataFrame:
        by_delivery = self._batch_counts.read().groupBy("delivery_no")
        return by_delivery.agg(*(F.sum(name).alias(name) for name in self.TESTS))
