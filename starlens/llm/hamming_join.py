"""Similarity self-join of 64-bit fingerprints by Hamming distance (generalised pigeonhole principle).

Split the bits into m parts and give part i a threshold t_i >= -1, with sum(t_i) = d - m + 1. Two
fingerprints within distance d then differ by at most t_i bits in some part, whichever thresholds
were chosen. Each fingerprint can therefore use the thresholds that minimise its estimated candidate
count, and skip a part (-1) in which its key is very common. Grouping correlated bits into the same
part concentrates the skew where it can be skipped. See Qin et al., "GPH: Similarity Search in
Hamming Space", ICDE 2018. Estimates only affect performance; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starlens.llm.batches import concat_ranges, slice_by_size, rebatch_by_key
from starlens.llm.frames import aggregate_batch_arrays
from starlens.operators.lookups import MaterializedLookup

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
TILE_ROWS = 2048
MAX_PAIRS_PER_BATCH = 1 << 20


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints_df` must have a distinct, non-null `fingerprint` per row and is scanned several
    times. Each task reduces its verified pairs to a spanning forest, so a dense cluster does not
    emit every pair. `num_parts` defaults to the value with the lowest estimated cost.
    """
    plan = plan_probes(fingerprints_df, max_distance, num_parts)
    entries_df = fingerprints_df.mapInArrow(
        plan.entries, "part int, key long, is_probe boolean, fingerprint long"
    )
    tiles_df = (
        _tile_skewed_buckets(entries_df, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles_df.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "a long, b long"
    )


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each part, with a value histogram for each 16-bit chunk of a part."""

    max_distance: int
    parts: list[list[int]]
    histograms: list[list[np.ndarray]]

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and part, plus probes for keys within its threshold."""
        distributions = [
            [
                _compute_distance_distribution(h, self.max_distance)
                for h in part_histograms
            ]
            for part_histograms in self.histograms
        ]
        for batch in batches:
            fingerprints = _fingerprints_as_uint64(batch)
            thresholds, _ = allocate_thresholds(
                self._costs(fingerprints, distributions)
            )
            for part, bits in enumerate(self.parts):
                keys = _project_bits(fingerprints, bits)
                yield _entries(part, keys, False, fingerprints)
                for distance in range(
                    min(thresholds[part].max(initial=-1), len(bits)) + 1
                ):
                    flip_masks = _build_flip_masks(len(bits), distance)
                    probe_rows = np.flatnonzero(thresholds[part] >= distance)
                    for row_slice in slice_by_size(
                        np.full(len(probe_rows), len(flip_masks)),
                        MAX_PAIRS_PER_BATCH // 4,
                    ):
                        rows = probe_rows[row_slice]
                        probe_keys = (keys[rows, None] ^ flip_masks).ravel()
                        yield _entries(
                            part,
                            probe_keys,
                            True,
                            np.repeat(fingerprints[rows], len(flip_masks)),
                        )

    def _costs(
        self, fingerprints: np.ndarray, distributions: list[list[np.ndarray]]
    ) -> np.ndarray:
        row_count = self.histograms[0][0].sum()
        costs = []
        for bits, part_distributions in zip(self.parts, distributions):
            distance_probs = [
                distribution[:, _project_bits(fingerprints, chunk)]
                for chunk, distribution in zip(_chunk_bits(bits), part_distributions)
            ]
            costs.append(
                _estimate_threshold_costs(distance_probs, len(bits), row_count)
            )
        return np.array(costs)


def plan_probes(
    fingerprints_df: DataFrame, max_distance: int, num_parts: int | None = None
) -> ProbePlan:
    """Choose the parts and build their histograms, each with a fixed-size aggregate over all rows."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    moments = aggregate_batch_arrays(
        fingerprints_df, _compute_bit_moments, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    row_count = max(int(moments[-1]), 1)
    cooccurrence = moments[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / row_count
    candidate_part_counts = [num_parts] if num_parts else range(1, max_distance + 2)
    best_groups = min(
        (
            group_correlated_bits(cooccurrence, part_count)
            for part_count in candidate_part_counts
        ),
        key=lambda groups: _estimate_typical_cost(
            groups, np.diag(cooccurrence), row_count, max_distance
        ),
    )
    chunks = [chunk for bits in best_groups for chunk in _chunk_bits(bits)]
    end_offsets = np.cumsum([1 << len(chunk) for chunk in chunks])
    counts = aggregate_batch_arrays(
        fingerprints_df,
        partial(_compute_chunk_histograms, pieces=chunks),
        int(end_offsets[-1]),
    )
    histograms = iter(np.split(counts, end_offsets[:-1]))
    histograms_by_part = [
        [next(histograms) for _ in _chunk_bits(bits)] for bits in best_groups
    ]
    return ProbePlan(max_distance, best_groups, histograms_by_part)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal width, greedily adding the most correlated bit.

    `cooccurrence[i, j]` is the fraction of fingerprints in which bits i and j are both 1.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    abs_correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_correlation, 0)
    unassigned_bits = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned_bits) // remaining_parts):
            scores = abs_correlation[
                np.ix_(unassigned_bits, group or unassigned_bits)
            ].sum(axis=1)
            group.append(unassigned_bits.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds [part, query] that miss no pair, and their cost per query.

    `costs[part, t + 1, query]` is the cost of threshold t, for t from -1 to the distance d. The
    values t + 1 must sum to a budget of d + 1, which is allocated by knapsack dynamic programming.
    """
    num_parts, num_levels, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((num_parts, num_queries), np.int64)
    allocation[0] = num_levels - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_queries)]
        allocation[0] -= allocation[part]
    return allocation - 1, min_costs[-1]


def _estimate_threshold_costs(
    distance_probs: Sequence[np.ndarray], width: int, row_count: int
) -> np.ndarray:
    """Estimate a part's candidate plus probe cost [t + 1, query], assuming independent chunks.

    `distance_probs[chunk][k, query]` is the fraction of fingerprints that differ from the query by
    exactly k bits in that chunk.
    """
    combined_probs, *remaining_probs = distance_probs
    num_levels = len(combined_probs)
    for chunk_probs in remaining_probs:
        combined_probs = np.array(
            [
                (combined_probs[: k + 1] * chunk_probs[k::-1]).sum(axis=0)
                for k in range(num_levels)
            ]
        )
    probe_counts = np.array([[float(comb(width, k))] for k in range(num_levels)])
    costs = np.cumsum(row_count * combined_probs + PROBE_COST * probe_counts, axis=0)
    return np.vstack([np.zeros_like(costs[:1]), costs])


def _estimate_typical_cost(
    groups: list[list[int]], means: np.ndarray, row_count: int, max_distance: int
) -> float:
    mismatch_probs = 2 * means * (1 - means)
    probs_by_bit = np.zeros((FINGERPRINT_BITS, max_distance + 2, 1))
    probs_by_bit[:, 0, 0], probs_by_bit[:, 1, 0] = 1 - mismatch_probs, mismatch_probs
    costs = [
        _estimate_threshold_costs(
            probs_by_bit[bits, : max_distance + 1], len(bits), row_count
        )
        for bits in groups
    ]
    return allocate_thresholds(np.array(costs))[1][0]


def _compute_distance_distribution(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the fraction of counted values exactly k bits from `value`, indexed by [k, value]."""
    distribution = np.zeros((max_distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        halves = distribution.reshape(len(distribution), -1, 2, 1 << bit)
        halves[1:] += halves[:-1, :, ::-1].copy()
    return distribution


def _compute_bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        (
            _fingerprints_as_uint64(batch)[:, None]
            >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
        )
        & 1
    ).astype(float)
    return np.append(bits.T @ bits, len(bits)).astype(np.int64)


def _compute_chunk_histograms(
    batch: pa.RecordBatch, pieces: list[list[int]]
) -> np.ndarray:
    fingerprints = _fingerprints_as_uint64(batch)
    keys = [_project_bits(fingerprints, chunk).astype(np.int64) for chunk in pieces]
    return np.concatenate(
        [np.bincount(k, minlength=1 << len(chunk)) for k, chunk in zip(keys, pieces)]
    )


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _project_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    keys = np.zeros_like(fingerprints)
    for position, bit in enumerate(bits):
        keys |= ((fingerprints >> bit) & 1) << position
    return keys


def _build_flip_masks(width: int, distance: int) -> np.ndarray:
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [sum(combination) for combination in combinations(bit_masks, distance)],
        np.uint64,
    )


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _entries(
    part: int, keys: np.ndarray, is_probe: bool, fingerprints: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": np.full(len(keys), part, np.int32),
            "key": keys.view(np.int64),
            "is_probe": np.full(len(keys), is_probe),
            "fingerprint": fingerprints.view(np.int64),
        }
    )


def _tile_skewed_buckets(entries_df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into a grid of tiles, with each probe/index pair in exactly one tile."""
    grid_sizes_df = entries_df.groupBy("part", "key").agg(
        expr(f"ceil(count_if(is_probe) / {tile_rows}) AS height"),
        expr(f"ceil(count_if(NOT is_probe) / {tile_rows}) AS width"),
    )
    skewed_buckets = MaterializedLookup(grid_sizes_df.filter("height > 1 OR width > 1"))
    sized_df = skewed_buckets.join_to(
        entries_df, ["part", "key"], "fingerprint", "left"
    )
    salted_df = (
        sized_df.fillna(1, ["height", "width"])
        .filter("height > 0 AND width > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), if(is_probe, height, width)) AS own",
            "explode(sequence(0, if(is_probe, width, height) - 1)) AS other",
        )
    )
    cell_expr = "if(is_probe, own * width + other, other * width + own)"
    return salted_df.selectExpr(
        f"xxhash64(part, key, {cell_expr}) AS tile", "is_probe", "fingerprint"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = _fingerprints_as_uint64(batch)
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        probes = fingerprints[is_probe]
        index_entries = fingerprints[~is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
        counts = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts
        nodes = np.unique(fingerprints)
        roots = np.arange(len(nodes))
        for probe_slice in slice_by_size(counts, MAX_PAIRS_PER_BATCH):
            a = np.repeat(probes[probe_slice], counts[probe_slice])
            b = index_entries[concat_ranges(starts[probe_slice], counts[probe_slice])]
            is_match = (b < a) & (np.bitwise_count(a ^ b) <= max_distance)
            roots = _union_components(
                roots, nodes.searchsorted(a[is_match]), nodes.searchsorted(b[is_match])
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        signed_nodes = nodes.view(np.int64)
        yield pa.record_batch(
            {"a": signed_nodes[non_roots], "b": signed_nodes[roots[non_roots]]}
        )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each (a, b) pair and return each node's root, its smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
