"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starlens.operators.lookups import MaterializedLookup


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    key_fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*key_fields).alias("document")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with '' and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def temp_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_work{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    temp_col = temp_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `findings`, which must be unique by `document`, and add `build_columns(finding)`.

    The finding is a struct, null for unmatched documents. Small `findings` are broadcast to avoid
    shuffling the texts.
    """
    temp_col = temp_column_name(docs)
    lookup_df = MaterializedLookup(findings.select(struct("*").alias(temp_col))).hinted
    joined_df = docs.join(
        lookup_df, document_key() == col(temp_col)["document"], "left"
    )
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a `semi` or `anti` join against the `document` column of `keys`."""
    temp_col = temp_column_name(docs)
    return docs.join(
        keys.select(col("document").alias(temp_col)),
        document_key() == col(temp_col),
        how,
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def deterministic_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows by content hash, independent of partitioning."""
    sample_key = hash_uniform(*df.columns)
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)


def aggregate_batch_arrays(
    df: DataFrame,
    batch_to_array: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    agg_func: str = "sum",
) -> np.ndarray:
    """Map each batch to a fixed-size int64 array and reduce element-wise with `sum` or `bit_or`."""
    merge = {"sum": np.add, "bit_or": np.bitwise_or}[agg_func]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = reduce(merge, map(batch_to_array, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(values)
        yield pa.record_batch({"cell": indices, "value": values[indices]})

    partials_df = df.mapInArrow(aggregate_partition, "cell long, value long")
    totals = (
        partials_df.groupBy("cell").agg(expr(f"{agg_func}(value) AS value")).toArrow()
    )
    merged = np.zeros(size, np.int64)
    merged[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return merged
