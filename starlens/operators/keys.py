"""Integer-key joins to a large table that check the other side's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    when,
)

from starlens.operators.lookups import fits_broadcast

# 40 MB at eight bytes per key.
MAX_BROADCAST_KEYS = 5_000_000

# An unsalted key holds at most 0.1% of the rows. Salting splits a key holding a third to that size.
MAX_SALTED_KEYS = 1_000
NUM_SALTS = 256


def join_dimensions(
    rows: DataFrame, dimensions: Sequence[DataFrame], row_id: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join unaggregated rows to dimensions of any size, each on its first column.

    Small dimensions are broadcast. Otherwise, the most frequent keys and null are salted by
    `row_id` to avoid skew, and only the dimension rows for those keys are replicated per salt.
    """
    joined = rows
    for dimension in dimensions:
        key = dimension.columns[0]
        if fits_broadcast(dimension):
            joined = joined.join(broadcast(dimension), key, how)
            continue
        hot_keys = (
            rows.groupBy(key).count().orderBy(desc("count")).take(MAX_SALTED_KEYS)
        )
        is_hot_key = col(key).isNull() | col(key).isin([row[key] for row in hot_keys])
        num_salts = when(is_hot_key, NUM_SALTS).otherwise(1)
        salted = joined.withColumn("_salt", pmod(F.hash(row_id), num_salts))
        replicated = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        joined = salted.join(replicated, [key, "_salt"], how).drop("_salt")
    return joined


def prefilter_by_keys(
    stored: DataFrame, keys_df: DataFrame, key: str, max_key: int
) -> DataFrame:
    """Prefilter `stored` before a join with `keys_df`, returning a superset of the matching rows.

    Keys above `max_key`, the largest stored key, are skipped; if none remain, nothing is read. The
    rest prune the scan with up to 65 range predicates that double in width with distance from
    `max_key`, so a few old keys do not force a scan of everything up to the recent ones. If the
    keys are few enough to broadcast, a semi join also drops non-matching rows before the shuffle.
    """
    keys = keys_df.select(key).filter(col(key) <= max_key)
    distance_bucket = floor(log2(float(max_key) - col(key) + 1))
    ranges = (
        keys.groupBy(distance_bucket)
        .agg(F.count("*"), F.min(key), F.max(key))
        .collect()
    )
    predicates = [f"{key} >= {low} AND {key} <= {high}" for _, _, low, high in ranges]
    in_range = stored.filter(" OR ".join(predicates) or "false")
    if sum(count for _, count, _, _ in ranges) > MAX_BROADCAST_KEYS:
        return in_range
    return in_range.join(broadcast(keys), key, "left_semi")


def exclude_keys(
    stored: DataFrame, excluded: DataFrame, key: str, excluded_count: int
) -> DataFrame:
    """Anti-join `stored` with `excluded`, broadcasting the keys if `excluded_count` is small."""
    keys = excluded.select(key)
    return stored.join(
        broadcast(keys) if excluded_count <= MAX_BROADCAST_KEYS else keys,
        key,
        "left_anti",
    )
