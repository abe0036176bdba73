"""SparkSession setup and helpers for running many small jobs in one session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance and housekeeping, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Row counts observed during a write arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Streaming reports keep one state row per doctor or rep, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sketches and sets fall back from hash to sort-based aggregation beyond this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # MLlib shuffles its tree histograms as serialized objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A load runs the same few dozen query plans for every delivery, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "starlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, overridden by `settings`."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster with a copy of the current config and no temp views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark job per item concurrently and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run zero-argument callables with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as a load log, without running a job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
