"""Suffix array (SA-IS) and longest common prefix (LCP) construction for a single shard.

See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction",
IEEE Transactions on Computers, 2011, and Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array", CPM 2009.
"""

from __future__ import annotations

import numpy as np

from starlens.llm.batches import concat_ranges, runs


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size, dtype=np.int32)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    irreducible = np.ones(size, bool)
    is_consecutive = previous[1:] == previous[:-1] + 1
    irreducible[1:] = ~is_consecutive | (data[:-1] != data[previous[1:] - 1])

    blocks = sliding_uint64_view(data)
    ends = positions.copy()
    active = np.flatnonzero(irreducible)
    pos, prev_pos = active, previous[active]
    while len(active):
        difference = blocks[pos] ^ blocks[prev_pos]
        match_len = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        match_len = np.minimum(match_len, size - np.maximum(pos, prev_pos))
        ends[active] = pos + match_len
        full_match = match_len == 8
        active = active[full_match]
        pos = pos[full_match] + 8
        prev_pos = prev_pos[full_match] + 8
    return np.maximum.accumulate(ends) - positions


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. `symbols` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    l_pass = _InductionPass(symbols, ~is_s_type)
    s_pass = _InductionPass(symbols.max() - symbols, is_s_type)

    def induce(seeds: np.ndarray) -> np.ndarray:
        order = l_pass.induce(seeds)
        return s_pass.induce(order[~is_s_type[order]][::-1])[::-1]

    # Inducing from LMS positions sorts the LMS substrings, whatever their order within a bucket.
    initial_order = induce(lms_positions[_stable_argsort(symbols[lms_positions])[1]])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    all_distinct = ranks.max() + 1 == len(ranks)
    return induce(lms_positions[lms_order if all_distinct else _sort_suffixes(ranks)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols shares one type."""
    starts, sizes = runs(symbols)
    values = symbols[starts]
    return np.repeat(np.append(values[:-1] < values[1:], True), sizes)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, given their sorted order."""
    starts = lms_positions[order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    candidates = np.flatnonzero(sizes[1:] == sizes[:-1])
    candidates = candidates[
        symbols[starts[candidates]] == symbols[starts[candidates + 1]]
    ]
    positions = concat_ranges(starts[candidates], sizes[candidates])
    next_positions = positions + np.repeat(
        starts[candidates + 1] - starts[candidates], sizes[candidates]
    )
    is_new = np.ones(len(order), bool)
    is_new[candidates + 1] = np.logical_or.reduceat(
        symbols[positions] != symbols[next_positions],
        np.cumsum(sizes[candidates]) - sizes[candidates],
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Uses radix sort for int16 keys."""
    if keys.dtype == np.int16:
        order = keys.argsort(kind="stable")
        return keys[order].astype(np.int64), order
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


class _InductionPass:
    """An induced sorting pass that places the suffixes in `target_mask` at their bucket heads."""

    def __init__(self, symbols: np.ndarray, target_mask: np.ndarray):
        self._symbols = symbols
        alphabet_size = int(symbols.max()) + 1
        prev_buckets = np.append(-1, np.where(target_mask, symbols, -1)[:-1])
        self._bucket_before = prev_buckets.astype(
            np.int16 if alphabet_size < 1 << 15 else np.int32
        )
        self._room = np.bincount(prev_buckets + 1, minlength=alphabet_size + 1)[1:]
        self._has_sentinel = bool(target_mask[-1])

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Merge the target suffixes with sorted seeds, placing each when its successor is scanned.

        All entries before the first empty slot are final, so they are scanned as one batch.
        """
        if self._has_sentinel:
            seeds = np.append(seeds, np.int32(len(self._symbols) - 1))
        seed_buckets = self._symbols[seeds]
        sizes = self._room + np.bincount(seed_buckets, minlength=len(self._room))
        heads = np.cumsum(sizes) - sizes
        order = np.full(sizes.sum(), -1, np.int32)
        order[np.arange(len(seeds)) + np.cumsum(self._room)[seed_buckets]] = seeds

        cursor, lookahead = 0, 256
        while cursor < len(order):
            window = order[cursor : cursor + lookahead]
            first_empty = int(window.argmin())
            batch = window[:first_empty] if window[first_empty] < 0 else window
            prev_buckets = self._bucket_before.take(batch)
            targets = (prev_buckets >= 0).nonzero()[0]
            buckets, sort_indices = _stable_argsort(prev_buckets[targets])
            slots = (
                heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
            )
            order[slots] = batch[targets[sort_indices]] - 1
            heads[buckets] = slots + 1
            cursor = cursor + len(batch)
            lookahead = min(4 * len(batch) + 256, 8192)
        return order
