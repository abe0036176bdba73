"""Prefix join implemented as a sort-merge range join.

In sorted order, the keys that start with a prefix form an interval, and any two such intervals are
either nested or disjoint. A single pass over the merged keys and prefixes therefore only needs a
stack of the open intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence, xxhash64
from pyspark.sql.types import ArrayType, StructType

from starlens.llm.frames import deterministic_sample
from starlens.llm.key_ranges import range_index
from starlens.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 100


def join_prefixes(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """For each point, collect the `value` of every `prefix` of its `key`, shortest prefix first.

    `points_df` must have a non-null `key` and a `point` struct, and is scanned several times. The
    result has the columns `point` and `values`. Keys are salted with a hash of `point` to avoid
    skew, and each prefix is replicated to every range partition that its interval overlaps.
    Neither side is broadcast.
    """
    # Hex encoding preserves order and prefixes, and "-" and "G" sort below and above all hex digits.
    salted_key = concat(F.hex("key"), lit("-"), F.hex(xxhash64("point")))
    num_partitions = get_shuffle_partitions(points_df.sparkSession)
    sample_df = deterministic_sample(
        points_df.select(salted_key.alias("place")), num_partitions * SAMPLES_PER_RANGE
    )
    sample = sorted(row.place for row in sample_df.collect())
    boundaries = sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )

    first_partition = range_index(F.hex("prefix"), boundaries)
    last_partition = range_index(concat(F.hex("prefix"), lit("G")), boundaries)
    intervals_df = prefixes_df.select(
        explode(sequence(first_partition, last_partition)).alias("range"),
        col("prefix").alias("key"),
        "value",
    )
    merged_df = points_df.select(
        range_index(salted_key, boundaries).alias("range"), "key", "point"
    )
    merged_df = merged_df.unionByName(intervals_df, allowMissingColumns=True)
    sorted_df = merged_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key", col("point").isNotNull())
    output_schema = StructType([merged_df.schema["point"]])
    output_schema.add("values", ArrayType(merged_df.schema["value"].dataType))
    return sorted_df.select("key", "point", "value").mapInArrow(
        _match_sorted_prefixes, output_schema
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack, value_stack = [], []
    for batch in batches:
        point_mask = batch["point"].is_valid()
        prefix_values = iter(
            batch["value"].filter(batch["point"].is_null()).to_pylist()
        )
        matches = []
        for key, is_point in zip(batch["key"].to_pylist(), point_mask.to_pylist()):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
                value_stack = value_stack[:-1]
            if is_point:
                matches.append(value_stack)
            else:
                prefix_stack.append(key)
                value_stack = [*value_stack, next(prefix_values)]
        values = pa.array(matches, pa.list_(batch["value"].type))
        yield pa.record_batch(
            {"point": batch["point"].filter(point_mask), "values": values}
        )
