"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Keys are sampled with probability proportional to size, and the sample's quantiles split the key
space into many more ranges than shards. Exact range sizes are then computed, oversized ranges are
resampled and split again, and consecutive ranges are packed into shards. Only range statistics and
split points are collected to the driver, and their number depends only on the shard count.
"""

from __future__ import annotations

from collections import deque
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from starlens.llm.frames import hash_uniform, temp_column_name, with_struct_fields
from starlens.llm.key_ranges import array_literal, range_index
from starlens.session import get_shuffle_partitions
from starlens.sources.storage import spill

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
RECORD_OVERHEAD = 16

# A single task sorts each range's sample, so a range needing more splits takes multiple passes.
CUTS_PER_PASS = 8192

# A position is a composite sort key: key, id, row number. The last two are padded to this width.
PART_WIDTH = 16


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def content_key(text: Column) -> Column:
    """Return a hash key that orders documents pseudo-randomly and co-locates identical texts."""
    return _to_padded_hex(xxhash64(text))


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's index in its shard by `key` and `doc_id`.

    Shards are ordered by the string `key`, and rows with the same key go to the same shard. Two
    exceptions keep shards balanced: a large key that would overflow a shard is deferred to the
    next one, and a key larger than a whole shard is split by `doc_id`.

    Null keys are treated as empty, null ids sort first, and sizes that are null or below 1 count
    as 1. Duplicate rows get distinct slots, and a row larger than a shard gets its own shard. With
    fewer keys than shards, or empty input, some shards stay empty. Other columns pass through.

    Rows are shuffled once, and the output is range-partitioned into tasks of similar byte size.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    temp_col = temp_column_name(rows)
    sortable_id = col("doc_id").cast("long").bitwiseXOR(lit(-(1 << 63)))
    position = concat(
        make_valid_utf8(coalesce(key, lit(""))),
        lit("\0"),
        _to_padded_hex(coalesce(sortable_id, lit(0))),
        _to_padded_hex(monotonically_increasing_id()),
    )
    record = struct(position.alias("position"), greatest(size, lit(1)).alias("size"))
    spilled_df = spill(rows.withColumn(temp_col, record))
    boundaries, ranges = _split(
        spilled_df.select(f"{temp_col}.*"), shards * ranges_per_shard
    )

    shard_by_range = [0] * (len(boundaries) + 1)
    slot_offsets = [0] * (len(boundaries) + 1)
    for shard, shard_ranges in enumerate(
        _pack_ranges(ranges, shards, ranges_per_shard)
    ):
        next_slot = 0
        for stats in sorted(shard_ranges):
            shard_by_range[stats.range], slot_offsets[stats.range] = shard, next_slot
            next_slot += stats.rows
    range_id = col(f"{temp_col}.range")
    range_lookup = range_index(col(f"{temp_col}.position"), boundaries)
    ranged_df = spilled_df.withColumn(
        temp_col, col(temp_col).withField("range", range_lookup)
    )
    task_col = temp_column_name(ranged_df)
    num_tasks = min(get_shuffle_partitions(rows.sparkSession), len(shard_by_range))
    task_by_range = array_literal(
        _assign_ranges_to_tasks(ranges, len(shard_by_range), num_tasks), "int"
    )
    range_window = Window.partitionBy(task_col, range_id).orderBy(
        f"{temp_col}.position"
    )
    columns = {
        "shard": array_literal(shard_by_range, "int")[range_id],
        "slot": array_literal(slot_offsets, "long")[range_id]
        + row_number().over(range_window)
        - 1,
    }
    partitioned_df = ranged_df.withColumn(
        task_col, task_by_range[range_id]
    ).repartitionById(num_tasks, task_col)
    return partitioned_df.withColumns(columns).drop(temp_col, task_col)


def write_shards(docs: DataFrame, shards: int, folder: str) -> None:
    """Write documents to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    text = col("text")
    sharded_df = assign_shards(docs, shards, content_key(text), record_size(text))
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _split(records_df: DataFrame, num_ranges: int) -> tuple[list[str], list[Row]]:
    """Split until no multi-row range exceeds twice the target size; return boundaries and stats."""
    boundaries: list[str] = []
    while True:
        ranged_df = records_df.withColumn(
            "range", range_index(col("position"), boundaries)
        )
        agg_exprs = (
            "count(*) rows",
            "sum(size) bytes",
            "min(position) low",
            "max(position) high",
        )
        ranges = sorted(ranged_df.groupBy("range").agg(*map(expr, agg_exprs)).collect())
        target_bytes = sum(stats.bytes for stats in ranges) / num_ranges
        oversized = [
            stats
            for stats in ranges
            if stats.rows > 1 and stats.bytes > 2 * target_bytes
        ]
        if not oversized:
            return boundaries, ranges

        split_specs: list[dict | None] = [None] * (len(boundaries) + 1)
        for stats in oversized:
            spacing = max(target_bytes, stats.bytes / CUTS_PER_PASS)
            split_specs[stats.range] = {
                "ignored": _choose_truncation_length(stats),
                "spacing": spacing,
            }
        # Also split at each range's last key, to guarantee progress regardless of the sample.
        last_keys = [
            _truncate_position(stats.high, _choose_truncation_length(stats))
            for stats in oversized
        ]
        boundaries = sorted(
            {*boundaries, *last_keys, *_sample_split_points(ranged_df, split_specs)}
        )


def _choose_truncation_length(stats: Row) -> int:
    """Return the position suffix length to ignore, preferring splits between keys to within one."""
    widths = (2 * PART_WIDTH, PART_WIDTH, 0)
    return next(
        n
        for n in widths
        if _truncate_position(stats.low, n) != _truncate_position(stats.high, n)
    )


def _sample_split_points(
    ranged_df: DataFrame, split_specs: list[dict | None]
) -> list[str]:
    """Return quantiles, `spacing` bytes apart, of a size-weighted sample of each range to split.

    A key large enough to fill a range by itself gets a split point on both sides.
    """
    split_spec = array_literal(split_specs, "struct<ignored: int, spacing: double>")[
        col("range")
    ]
    oversized_df = with_struct_fields(ranged_df, split_spec).dropna()
    sample_interval = col("spacing") / SAMPLES_PER_RANGE
    # Row numbers depend on the partitioning, so use them only to distinguish otherwise equal rows.
    sampling_key = expr(
        f"left(position, length(position) - least(ignored, {PART_WIDTH}))"
    )
    sample_df = oversized_df.filter(
        hash_uniform(sampling_key, lit(len(split_specs))) * sample_interval
        < col("size")
    )
    key = expr("left(position, length(position) - ignored) AS key")
    weights_df = sample_df.groupBy("range", "spacing", key).agg(
        F.sum(greatest("size", sample_interval)).alias("weight")
    )
    cumulative_df = weights_df.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY range ORDER BY key) reached"
    )
    quantiles_df = cumulative_df.filter(
        "floor(reached / spacing) > floor((reached - weight) / spacing)"
    )
    split_points_expr = (
        "explode(if(weight >= spacing, array(key, key || '~'), array(key)))"
    )
    return [row[0] for row in quantiles_df.selectExpr(split_points_expr).collect()]


def _pack_ranges(
    ranges: list[Row], shards: int, ranges_per_shard: int
) -> list[list[Row]]:
    """Pack ranges into shards in order, giving each shard an equal share of the remaining bytes."""
    remaining_bytes = sum(stats.bytes for stats in ranges)
    skew_threshold = 2 * remaining_bytes / shards / ranges_per_shard
    pending = deque(_units(ranges, remaining_bytes / shards))
    packed = []
    for remaining_shards in range(shards, 1, -1):
        capacity = remaining_bytes / remaining_shards
        shard_ranges = []
        deferred = []
        while pending and (
            not shard_ranges or len(pending) + len(deferred) >= remaining_shards
        ):
            unit_bytes, _ = pending[0]
            if (
                not shard_ranges
                or unit_bytes - capacity <= min(unit_bytes, skew_threshold) / 2
            ):
                shard_ranges += pending.popleft()[1]
                capacity = capacity - unit_bytes
                remaining_bytes = remaining_bytes - unit_bytes
            elif unit_bytes > skew_threshold and capacity > 0:
                deferred.append(pending.popleft())
            else:
                break
        pending.extendleft(reversed(deferred))
        packed.append(shard_ranges)
    return [*packed, [stats for _, unit in pending for stats in unit]]


def _units(ranges: list[Row], shard_bytes: float) -> list[tuple[int, list[Row]]]:
    """Return (bytes, ranges) packing units, grouping a key's ranges if they fit in one shard."""
    units = []
    for _, group in groupby(
        ranges, lambda stats: _truncate_position(stats.low, 2 * PART_WIDTH)
    ):
        key_ranges = list(group)
        key_bytes = sum(stats.bytes for stats in key_ranges)
        units += (
            [(key_bytes, key_ranges)]
            if key_bytes <= shard_bytes
            else [(r.bytes, [r]) for r in key_ranges]
        )
    return units


def _assign_ranges_to_tasks(
    ranges: list[Row], num_ranges: int, num_tasks: int
) -> list[int]:
    """Map each range id to a task by its starting byte offset, dividing total bytes evenly."""
    total_bytes = sum(stats.bytes for stats in ranges)
    byte_offset = 0
    task_by_range = [0] * num_ranges
    for stats in ranges:
        task_by_range[stats.range] = int(byte_offset * num_tasks // total_bytes)
        byte_offset += stats.bytes
    return task_by_range


def _truncate_position(position: str, suffix_length: int) -> str:
    return position[: len(position) - suffix_length]


def _to_padded_hex(number: Column) -> Column:
    return lpad(F.hex(number), PART_WIDTH, "0")
