"""Find candidate duplicate windows across documents and assign them partition keys.

Identical windows have the same anchor (see `anchors`), so a window whose anchor appears in no other
document cannot be a duplicate. Every other anchor gets a `route`, the partition key for all of its
windows.

A rare anchor's route is derived from the location of its first occurrence, so a long passage shared
by a few documents keeps one route and can be shuffled as one record. A frequent anchor gets its own
route, which spreads a passage shared by many documents across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starlens.llm.anchors import find_anchor_runs, mean_run_length
from starlens.llm.batches import buffers, coalesce_batches, splitmix64, runs
from starlens.session import get_shuffle_partitions

ANCHORS_PER_BUCKET = 1 << 20

# Buffer size for the map-side combine of identical anchors or passages before the shuffle.
COMBINE_BYTES = 8 << 20

# An anchor is frequent if its run count exceeds the global limit or the per-batch limit.
MAX_RARE_RUNS = 128
MAX_RARE_RUNS_PER_BATCH = 7

# Rare anchors that first occur in the same document block of this size share a route.
BLOCK_BYTES = 4096

_RUN_DTYPE = np.dtype(
    [
        ("code", "u4"),
        ("crowd", "i4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
    ]
)


def find_shared_runs(texts_df: DataFrame, length: int) -> DataFrame:
    """Return runs (`doc_id`, `start`, `windows`, `route`) whose anchor is in multiple documents.

    `crowd` holds a frequent anchor's total run count on one of its runs, and is 0 on all others.
    Only hashes and positions are shuffled, not text.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_tasks = get_shuffle_partitions(texts_df.sparkSession)
    buckets = num_tasks * max(
        math.ceil(
            total_bytes / mean_run_length(length) / ANCHORS_PER_BUCKET / num_tasks
        ),
        1,
    )
    packed_df = texts_df.mapInArrow(
        partial(_pack_runs_by_bucket, length=length, buckets=buckets),
        "bucket int, runs binary",
    )
    # Hash partitioning so few buckets would skew tasks: some would get 4x the load, others none.
    by_bucket = packed_df.repartitionById(num_tasks, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        _filter_shared_runs,
        "doc_id long, start int, windows int, route int, crowd long",
    )


def _pack_runs_by_bucket(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize runs into one row per bucket, which is much cheaper than one row per run.

    An anchor that is already frequent within a batch sends one run to its bucket, with its local
    run count as `crowd`. Its other runs have a known route, so they are marked with a `crowd` of
    -1 and bucketed by `doc_id`. This keeps a very common passage from skewing a single task.
    """
    for batch in coalesce_batches(
        _extract_anchor_runs(batches, length, buckets), COMBINE_BYTES
    ):
        anchors = batch["anchor"].to_numpy()
        records = np.zeros(len(batch), _RUN_DTYPE)
        records["code"] = anchors & 0xFFFFFFFF
        for name in ("doc_id", "start", "windows"):
            records[name] = batch[name].to_numpy()

        order = np.argsort(anchors)
        group_starts, group_sizes = runs(anchors[order])
        is_frequent = (group_sizes > MAX_RARE_RUNS_PER_BATCH) & _has_multiple_values(
            records["doc_id"][order], group_starts
        )
        records["crowd"][order[np.repeat(is_frequent, group_sizes)]] = -1
        records["crowd"][order[group_starts[is_frequent]]] = group_sizes[is_frequent]

        bucket_ids = np.where(
            records["crowd"] < 0,
            _hash_to_bucket(records["doc_id"], buckets),
            anchors >> 32,
        )
        order = _argsort_keys(bucket_ids)
        group_starts, _ = runs(bucket_ids[order])
        payloads = pa.array(
            map(_serialize_runs, np.split(records.take(order), group_starts[1:])),
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[group_starts]].astype(np.int32),
                "runs": payloads,
            }
        )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs whose `anchor` packs a bucket id (high 32 bits) and a hash code (low 32 bits)."""
    for batch in batches:
        data, offsets = buffers(batch["text"])
        for anchor_runs in find_anchor_runs(data, offsets, length):
            codes = anchor_runs.anchor.view(np.int64) & 0xFFFFFFFF
            yield pa.record_batch(
                {
                    "anchor": _hash_to_bucket(anchor_runs.anchor, buckets) << 32
                    | codes,
                    "doc_id": batch["doc_id"].take(anchor_runs.text_no),
                    "start": (anchor_runs.start - offsets[anchor_runs.text_no]).astype(
                        np.int32
                    ),
                    "windows": anchor_runs.windows.astype(np.int32),
                }
            )


def _filter_shared_runs(bundles: pa.Table) -> pa.Table:
    records = np.concatenate(
        [_deserialize_runs(payload) for payload in bundles["runs"].to_pylist()]
    )
    prerouted = records[records["crowd"] < 0]
    records = records[records["crowd"] >= 0]
    records = records.take(_argsort_keys(records["code"]))
    group_starts, group_sizes = runs(records["code"])
    is_shared = _has_multiple_values(records["doc_id"], group_starts) | (
        np.maximum.reduceat(records["crowd"], group_starts) > 0
    )

    shared = records[np.repeat(is_shared, group_sizes)]
    group_starts, group_sizes = runs(shared["code"])
    run_counts = np.add.reduceat(
        np.maximum(shared["crowd"], 1), group_starts, dtype=np.int64
    )
    is_frequent = run_counts > np.minimum(group_sizes, MAX_RARE_RUNS)
    routes = np.where(
        is_frequent,
        shared["code"][group_starts],
        _hash_first_occurrences(shared, group_starts, group_sizes),
    )

    output_runs = np.concatenate((shared, prerouted))
    frequencies = np.zeros(len(output_runs), np.int64)
    frequencies[group_starts[is_frequent]] = run_counts[is_frequent]
    columns = {name: output_runs[name] for name in ("doc_id", "start", "windows")}
    columns["route"] = np.concatenate(
        (np.repeat(routes, group_sizes), prerouted["code"])
    ).view(np.int32)
    return pa.table(columns | {"crowd": frequencies}).sort_by("doc_id")


def _hash_first_occurrences(
    found: np.ndarray, group_starts: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Hash the document id and block index of each anchor's first occurrence."""
    min_doc_ids = np.minimum.reduceat(found["doc_id"], group_starts)
    in_first_doc = found["doc_id"] == np.repeat(min_doc_ids, group_sizes)
    starts = np.minimum.reduceat(
        np.where(in_first_doc, found["start"], np.iinfo(np.int32).max), group_starts
    )
    return splitmix64(
        splitmix64(min_doc_ids).view(np.int64) + starts // BLOCK_BYTES
    ).astype(np.uint32)


def _hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (splitmix64(values) % np.uint64(buckets)).view(np.int64)


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return indices that group equal 32-bit keys, several times faster than `argsort`."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _has_multiple_values(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, group_starts) != np.maximum.reduceat(
        values, group_starts
    )


def _serialize_runs(found: np.ndarray) -> bytes:
    """Serialize runs in byte-transposed order, so that unused bytes compress well."""
    return found.view(np.uint8).reshape(len(found), _RUN_DTYPE.itemsize).T.tobytes()


def _deserialize_runs(payload: bytes) -> np.ndarray:
    return (
        np.frombuffer(payload, np.uint8)
        .reshape(_RUN_DTYPE.itemsize, -1)
        .T.flatten()
        .view(_RUN_DTYPE)
    )
