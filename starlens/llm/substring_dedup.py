"""Exact substring deduplication: remove long strings that also occur in an earlier document.

The corpus is sharded by content, so shards can be searched independently:

1. Byte windows whose anchor occurs in no other document are filtered out, which eliminates most of
   the corpus without shuffling its text. The rest get a partition key, `route` (see
   `shared_anchors`).
2. Adjacent windows with the same route are shuffled as one passage, and a route is never split
   across shards.
3. Within each shard, a suffix array groups identical windows, and the longest common prefix (LCP)
   array gives the group boundaries.

Hashes are only used to partition windows. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from starlens.llm.batches import (
    CHUNK_BYTES,
    buffers,
    from_buffers,
    coalesce_batches,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    runs,
    slice_by_size,
    slice_texts,
    rebatch_by_key,
    hash_windows,
)
from starlens.llm.frames import temp_column_name
from starlens.llm.shared_anchors import (
    BLOCK_BYTES,
    COMBINE_BYTES,
    MAX_RARE_RUNS,
    find_shared_runs,
)
from starlens.llm.suffix_array import build_permuted_lcp, build_suffix_array
from starlens.operators.lookups import MaterializedLookup
from starlens.session import get_shuffle_partitions
from starlens.sources.storage import spill

MIN_LENGTH = 50
SHARD_BYTES = 2 << 20

SPAN_COLUMNS = ["doc_id", "text_hash", "start", "end"]
SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `removed`, the byte spans duplicated from earlier documents, and `kept`, the remainder.

    A byte is removed if it is part of a substring of `min_length` UTF-8 bytes that also occurs in
    the original text of a document with a smaller `doc_id`. Spans are maximal, sorted and
    half-open (`start`, `end`). They may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns pass through, and empty input gives empty output. `shard_bytes` only affects per-task
    memory usage.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    with_id_df = docs.filter("doc_id IS NOT NULL")
    null_id_df = docs.filter("doc_id IS NULL")
    spans_df = _merge_spans(
        _find_duplicate_spans(with_id_df, min_length, shard_bytes),
        "doc_id",
        "text_hash",
    )

    # `between` keeps the hash out of the join key, so the join can reuse the earlier text shuffle.
    temp_col = temp_column_name(docs)
    doc_spans = col(temp_col)
    same_text = xxhash64("text").between(doc_spans["text_hash"], doc_spans["text_hash"])
    join_condition = (col("doc_id") == doc_spans["doc_id"]) & same_text
    return (
        with_id_df.join(
            spans_df.select(struct("*").alias(temp_col)), join_condition, "left"
        )
        .unionByName(null_id_df, allowMissingColumns=True)
        .withColumn("removed", coalesce(doc_spans["spans"], array()))
        .withColumn("kept", arrow_udf(_strip_spans, "binary")("text", "removed"))
        .drop(temp_col)
    )


def _find_duplicate_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    shared_runs_df = spill(
        find_shared_runs(docs.selectExpr("bigint(doc_id) AS doc_id", "text"), length)
    )

    # A route is skewed (`crowded`) if it alone would fill half a shard or half a task.
    runs_per_task = shared_runs_df.count() / get_shuffle_partitions(docs.sparkSession)
    is_skewed = col("crowd") > max(
        min(shard_bytes / length, runs_per_task) / 2, MAX_RARE_RUNS
    )
    skewed_routes = MaterializedLookup(
        shared_runs_df.filter(is_skewed)
        .selectExpr("route", "true AS crowded")
        .distinct()
    )
    runs_by_doc_df = (
        skewed_routes.join_to(shared_runs_df, ["route"], "doc_id", "left")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            expr("collect_list(struct(start, windows, route, crowded IS TRUE)) AS runs")
        )
    )
    candidates_df = docs.select("doc_id", "text").join(runs_by_doc_df, "doc_id")
    passages_df = candidates_df.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text", "runs"
    ).mapInArrow(
        partial(_assign_partition_keys, length=length),
        f"route int, text binary, {SPAN_SCHEMA}",
    )
    partitioned_df = passages_df.repartition("route").sortWithinPartitions("route")
    return partitioned_df.mapInArrow(
        partial(_search_partition, length=length, limit=shard_bytes), SPAN_SCHEMA
    )


def _merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per key."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    bounds_df = spans_df.selectExpr(
        *keys,
        "start",
        "end",
        f"{prev_max_end} AS reach",
        f"lead(start) OVER ({window_spec}) AS next",
    ).selectExpr(
        *keys,
        "if(start <= reach, NULL, start) AS start",
        "if(next <= greatest(reach, end), NULL, greatest(reach, end)) AS end",
    )
    bound_arrays_df = bounds_df.groupBy(*keys).agg(
        *(sort_array(collect_list(bound)).alias(bound) for bound in ("start", "end"))
    )
    return bound_arrays_df.select(*keys, arrays_zip("start", "end").alias("spans"))


def _assign_partition_keys(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Key each passage by its route, splitting those on skewed routes into hash-keyed windows."""
    for batch in coalesce_batches(_extract_passages(batches, length), COMBINE_BYTES):
        passages, spans = _deduplicate_passages(batch)
        yield spans
        is_skewed = passages["crowded"].to_numpy(zero_copy_only=False)
        yield passages.filter(~is_skewed).drop_columns("crowded")
        skewed_passages = passages.filter(is_skewed)
        for chunk in slice_by_size(
            length * np.diff(buffers(skewed_passages["text"])[1]), COMBINE_BYTES
        ):
            windows, spans = _deduplicate_passages(
                _explode_windows(skewed_passages[chunk], length)
            )
            yield spans
            # In periodic text, collapse overlapping copies of a window into a single row.
            codes = _dictionary_encode_texts(windows)[1]
            order = np.argsort(codes, kind="stable")
            yield _merge_batch_spans(windows.take(order), codes[order])


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge contiguous runs with the same route and block into passages, and extract their text."""
    for batch in batches:
        data, offsets = buffers(batch["text"])
        anchor_runs, doc_indices = (
            batch["runs"].flatten(),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        anchor_runs = anchor_runs.take(
            np.argsort(doc_indices << 32 | anchor_runs.field(0).to_numpy())
        )
        starts, window_counts, routes = (
            field.to_numpy() for field in anchor_runs.flatten()[:3]
        )

        is_group_start = np.ones(len(anchor_runs), bool)
        is_group_start[1:] = np.diff(starts) != window_counts[:-1]
        for group_key in (doc_indices, routes, starts // BLOCK_BYTES):
            is_group_start[runs(group_key)[0]] = True
        group_starts = np.flatnonzero(is_group_start)
        # Texts with the same id also get each other's runs, which may overrun the shorter text.
        remaining_bytes = (
            np.diff(offsets)[doc_indices[group_starts]] - starts[group_starts]
        )
        sizes = np.minimum(
            np.add.reduceat(window_counts, group_starts) + length - 1, remaining_bytes
        )
        group_starts = group_starts[sizes >= length]
        sizes = sizes[sizes >= length]

        for chunk in slice_by_size(sizes, CHUNK_BYTES):
            first_runs = group_starts[chunk]
            texts = _extract_substrings(
                data,
                offsets[doc_indices[first_runs]] + starts[first_runs],
                sizes[chunk],
            )
            passages = _build_passage_batch(
                batch,
                doc_indices[first_runs],
                starts[first_runs],
                routes[first_runs],
                texts,
            )
            yield passages.append_column(
                "crowded", anchor_runs.field(3).take(first_runs)
            )


def _explode_windows(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = buffers(passages["text"])
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    return _build_passage_batch(
        passages,
        np.repeat(np.arange(len(passages)), window_counts),
        concat_ranges(passages["start"].to_numpy(), window_counts),
        splitmix64(hash_windows(splitmix64(data), length)[starts]),
        _extract_substrings(data, starts, np.full(len(starts), length)),
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return from_buffers(
        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    ).cast(pa.binary())


def _build_passage_batch(
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    routes: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "route": routes.astype(np.int32),
            "text": texts,
            "doc_id": source["doc_id"].take(row_indices),
            "text_hash": source["text_hash"].take(row_indices),
            "start": starts.astype(np.int32),
            "end": (starts + np.diff(buffers(texts)[1])).astype(np.int32),
        }
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep identical passages only for the earliest document; return the rest as text-free spans.

    Overlapping spans are merged, so each additional copy of a text costs one row regardless of how
    many routes it has. These spans need no search and can go to any shard.
    """
    _, codes, min_doc_ids = _dictionary_encode_texts(passages)
    is_duplicate = passages["doc_id"].to_numpy() > min_doc_ids[codes]
    spans = _merge_batch_spans(passages.select(SPAN_COLUMNS).filter(is_duplicate))
    routes = splitmix64(spans["doc_id"].to_numpy()).astype(np.int32)
    columns = [routes, pa.nulls(len(spans), pa.binary()), *spans.columns]
    return passages.filter(~is_duplicate), pa.record_batch(
        columns, ["route", "text", *SPAN_COLUMNS]
    )


def _merge_batch_spans(spans: pa.RecordBatch, *keys: np.ndarray) -> pa.RecordBatch:
    """Merge consecutive overlapping spans with the same document and keys, extending the first."""
    doc_ids, text_hashes, starts, ends = (
        spans[name].to_numpy() for name in SPAN_COLUMNS
    )
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    for group_key in (doc_ids, text_hashes, *keys):
        is_group_start[runs(group_key)[0]] = True
    group_starts = np.flatnonzero(is_group_start)
    merged_ends = pa.array(np.maximum.reduceat(ends, group_starts))
    return (
        spans.take(group_starts).drop_columns("end").append_column("end", merged_ends)
    )


def _dictionary_encode_texts(
    passages: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each passage's index into them, and each text's minimum id."""
    encoded = passages["text"].dictionary_encode()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        min_doc_ids, encoded.indices.to_numpy(), passages["doc_id"].to_numpy()
    )
    return encoded.dictionary, encoded.indices.to_numpy(), min_doc_ids


def _search_partition(
    batches: Iterator[pa.RecordBatch], length: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split route-sorted passages into shards of `limit` bytes and search each for duplicates."""
    for batch in coalesce_batches(rebatch_by_key(batches, "route"), COMBINE_BYTES):
        yield batch.filter(batch["text"].is_null()).select(SPAN_COLUMNS)
        passages = batch.filter(batch["text"].is_valid())
        route_offsets = np.append(runs(passages["route"].to_numpy())[0], len(passages))
        # Suffix sorting needs the memory that Arrow would otherwise retain from earlier batches.
        pa.default_memory_pool().release_unused()
        for chunk in slice_by_size(
            np.diff(buffers(passages["text"])[1][route_offsets]), limit
        ):
            yield _search_shard(
                passages[route_offsets[chunk.start] : route_offsets[chunk.stop]], length
            )


def _search_shard(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the passage spans covered by windows that also occur in an earlier document."""
    texts, codes, min_doc_ids = _dictionary_encode_texts(passages)
    data, offsets = buffers(texts)
    window_counts = np.diff(offsets) - length + 1
    window_min_ids = _min_doc_id_per_window(
        data,
        concat_ranges(offsets[:-1], window_counts),
        min_doc_ids,
        window_counts,
        length,
    )

    window_starts = concat_ranges(offsets[codes], window_counts[codes])
    row_indices = np.repeat(np.arange(len(passages)), window_counts[codes])
    duplicates = np.flatnonzero(
        window_min_ids[window_starts] < passages["doc_id"].to_numpy()[row_indices]
    )
    group_starts, group_sizes = runs(
        duplicates + row_indices[duplicates] - np.arange(len(duplicates))
    )
    row_indices, window_starts = (
        row_indices[duplicates[group_starts]],
        window_starts[duplicates[group_starts]],
    )
    left_trim = window_starts - offsets[codes[row_indices]]
    right_trim = window_counts[codes[row_indices]] - left_trim - group_sizes
    starts, ends = (
        passages[bound].to_numpy()[row_indices] for bound in ("start", "end")
    )
    bounds = [
        bound.astype(np.int32) for bound in (starts + left_trim, ends - right_trim)
    ]
    doc_keys = [passages[name].take(row_indices) for name in ("doc_id", "text_hash")]
    return pa.record_batch([*doc_keys, *bounds], SPAN_COLUMNS)


def _min_doc_id_per_window(
    data: np.ndarray,
    window_starts: np.ndarray,
    min_doc_ids: np.ndarray,
    window_counts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the minimum `doc_id` among identical windows, indexed by window start offset."""
    doc_ids = np.full(len(data), np.iinfo(np.int64).max)
    doc_ids[window_starts] = np.repeat(min_doc_ids, window_counts)
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        build_permuted_lcp(data, suffix_array)[suffix_array] < length
    )
    group_min_ids = np.minimum.reduceat(doc_ids[suffix_array], group_starts)
    doc_ids[suffix_array] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffix_array))
    )
    return doc_ids


def _strip_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in slice_texts(texts):
            data, offsets = buffers(texts[chunk])
            span_counts = spans[chunk].value_lengths().to_numpy()
            starts, ends = (
                bound.to_numpy() for bound in spans[chunk].flatten().flatten()
            )
            bounds = np.column_stack((starts, ends)).ravel() + np.repeat(
                offsets[:-1], 2 * span_counts
            )
            segment_sizes = np.diff(bounds, prepend=0, append=len(data))
            keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
            cumulative_removed = sizes_to_offsets(ends - starts)[
                sizes_to_offsets(span_counts)
            ]
            yield from_buffers(data[keep_mask], offsets - cumulative_removed).cast(
                pa.binary()
            )
