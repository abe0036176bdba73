"""Join a large table to a computed lookup table of unknown size, on possibly skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starlens.session import get_shuffle_partitions
from starlens.sources.storage import spill

MAX_BROADCAST_BYTES = 32 << 20

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


class MaterializedLookup:
    """A lookup table materialized once to shared storage, with its size measured during the write.

    Spark does not know the size of a computed result in advance, so it would start shuffling the
    other side of a join before discovering that a broadcast was possible.
    """

    def __init__(self, rows: DataFrame):
        observation = Observation()
        self.rows = spill(
            rows.observe(observation, count("*").alias("count"), _size(rows))
        )
        self.count = observation.get["count"]
        self.is_small = observation.get["size"] <= MAX_BROADCAST_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The rows, with a broadcast hint if the table is small. Use for joins without skew."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread: str | Column,
        how: str = "inner",
    ) -> DataFrame:
        """Join `rows` to this table, using a broadcast if it is small and `join_salted` if not."""
        if self.is_small:
            return rows.join(self.hinted, list(keys), how)
        return join_salted(rows, self.rows, keys, spread, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if a cheap-to-read table is small enough to broadcast, without materializing it."""
    return rows.agg(_size(rows)).first().size <= MAX_BROADCAST_BYTES


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting every key (including null) by a hash of `spread`.

    Rows of `table` are replicated only for the salts that occur with their key, so rare keys need
    one copy and the hottest key a few per task. `rows` is read twice and should be cheap to read.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(xxhash64(spread), lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _size(rows: DataFrame) -> Column:
    return coalesce(
        F.sum(_estimate_size_bytes(struct("*"), rows.schema)), lit(0)
    ).alias("size")


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    header_bytes = lit(16).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            header_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            header_bytes,
            lambda total, item: total + _estimate_size_bytes(item, kind.elementType),
        )
        return coalesce(array_bytes, header_bytes)
    if isinstance(kind, (StringType, BinaryType)):
        return header_bytes + coalesce(octet_length(value), lit(0))
    return lit(8)
