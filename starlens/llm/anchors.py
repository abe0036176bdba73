"""Anchor selection: sparse substring sampling in which identical byte windows share an anchor.

A window's anchor depends only on its content, and adjacent windows usually select the same one.
This is the mod-minimizer of Groot Koerkamp and Pibiri (WABI 2024): for 50-byte windows, it samples
a 29-byte substring roughly every 15 positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starlens.llm.batches import splitmix64, concat_ranges, runs
from starlens.llm.suffix_array import sliding_uint64_view

WINDOWS_AT_ONCE = 1 << 17
SEED_BYTES = 7


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: text index, byte offset, count and hash."""

    text_no: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def mean_run_length(length: int) -> float:
    """Return the expected number of windows per run."""
    return (2 * _num_anchor_positions(length) + 1) / 3


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    """Yield runs of `length`-byte windows per block, skipping windows that span text boundaries."""
    num_positions = _num_anchor_positions(length)
    for block_start in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        block = data[block_start : block_start + WINDOWS_AT_ONCE + length - 1]
        uint64_view = sliding_uint64_view(block)
        anchor_pos = _find_minimizers(uint64_view, len(block), length)
        anchor_pos -= (
            (anchor_pos - np.arange(len(anchor_pos), dtype=np.int32))
            // num_positions
            * num_positions
        )

        in_block = slice(
            *np.searchsorted(offsets, [block_start + 1, block_start + len(block)])
        )
        boundaries = np.unique(offsets[in_block]) - block_start
        first_spanning = np.maximum(
            boundaries - length + 1, np.append(0, boundaries[:-1])
        )
        spanning = concat_ranges(first_spanning, boundaries - first_spanning)
        anchor_pos[spanning[spanning < len(anchor_pos)]] = -1

        starts, run_lengths = runs(anchor_pos)
        starts, run_lengths = (
            starts[anchor_pos[starts] >= 0],
            run_lengths[anchor_pos[starts] >= 0],
        )
        hashes = _hash_seeds(
            uint64_view, anchor_pos[starts], length - num_positions + 1
        )
        text_idx = np.searchsorted(offsets, block_start + starts, "right") - 1
        yield AnchorRuns(text_idx, block_start + starts, run_lengths, hashes)


def _num_anchor_positions(length: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return max((length - SEED_BYTES + 1) // 2, 1)


def _find_minimizers(uint64_view: np.ndarray, size: int, length: int) -> np.ndarray:
    """Return the position of each window's minimum-hash seed, taking the leftmost on ties."""
    seed_length = min(SEED_BYTES, length)
    keys = uint64_view[: size - seed_length + 1] << np.uint64(64 - 8 * seed_length)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys &= np.uint64(0xFFFFFFFF << 32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    span = 1
    seeds_per_window = length - seed_length + 1
    while span < seeds_per_window:
        step = min(span, seeds_per_window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys.astype(np.int32)


def _hash_seeds(uint64_view: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - size, 0))
        hashes = splitmix64(hashes + (uint64_view[starts + offset] << excess_bits))
    return hashes
