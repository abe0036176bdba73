"""File stream sources for deliveries and sales, and the shared launcher for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list
from pyspark.sql.streaming import StreamingQuery

from starlens.schema import SALES, TableSpec
from starlens.sources.csv_files import CsvRules, read_delivery_file
from starlens.sources.feeds import delivery_file_path, delivery_folder
from starlens.sources.storage import without_wildcards

# By default Spark ignores a file that is a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

# Split a large backlog into batches of this size so that a failure reprocesses only one batch.
MAX_BATCH_BYTES = 2**38

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Number of batch IDs reserved for each trigger of a delivery stream.
_BATCHES_PER_TRIGGER = 1_000_000


def start_delivery_stream(
    spark: SparkSession,
    inbox: str,
    spec: TableSpec,
    handle: Callable[[DataFrame, int], None],
    location: str,
    every: str | None,
    rules: CsvRules = CsvRules(),
) -> StreamingQuery:
    """Start a streaming query that reads one table from new delivery folders in `inbox`.

    Move each delivery into the inbox atomically by renaming its folder. Spark's built-in batch
    limits select individual files by age, which would split and reorder deliveries, so Spark is
    used only for file discovery. Files are parsed as in the batch load and passed to `handle` in
    batches of complete deliveries, in ascending order. Batch IDs increase monotonically and are
    stable across replays. See `start` for trigger and checkpoint behaviour.
    """

    def process_new_files(files: DataFrame, trigger_id: int) -> None:
        for batch_index, paths in enumerate(_batch_paths_by_delivery(files)):
            batch_df = read_delivery_file(spark, paths, spec, rules, basePath=inbox)
            handle(batch_df, trigger_id * _BATCHES_PER_TRIGGER + batch_index)

    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(f"{_BINARY_FILE_SCHEMA}, delivery_no int")
        .load(
            delivery_file_path(delivery_folder(inbox, "*"), spec),
            basePath=inbox,
            **_NO_FILE_AGE_LIMIT,
        )
        .select("delivery_no", "path", "length")
    )
    return start(new_files_df, process_new_files, location, every)


def stream_sales(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using the sales schema."""
    reader = spark.readStream.schema(SALES.ddl).options(
        recursiveFileLookup=True, **_NO_FILE_AGE_LIMIT
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def start(
    stream_df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    location: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handle` and checkpoints under `location`.

    If `every` is a trigger interval such as '1 minute', the query keeps running; otherwise it
    processes the available data and stops. In both cases a restart resumes from the checkpoint.
    Spark may replay the last batch, so `handle` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .trigger(**trigger)
        .start(checkpointLocation=f"{location}/progress")
    )


def _batch_paths_by_delivery(files: DataFrame) -> Iterator[list[str]]:
    """Yield each batch's file paths. Only a single-delivery batch can exceed `MAX_BATCH_BYTES`."""
    deliveries_df = files.groupBy("delivery_no").agg(
        F.sum("length"), collect_list("path")
    )
    batch_paths, total_bytes = [], 0
    for _, delivery_bytes, paths in sorted(deliveries_df.collect()):
        if batch_paths and total_bytes + delivery_bytes > MAX_BATCH_BYTES:
            yield batch_paths
            batch_paths, total_bytes = [], 0
        batch_paths += map(without_wildcards, paths)
        total_bytes += delivery_bytes
    if batch_paths:
        yield batch_paths
