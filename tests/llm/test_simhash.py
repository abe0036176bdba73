"""Compare SimHash near-duplicate groups with a brute-force, all-pairs reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from starlens.llm.hamming_join import (
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from starlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starlens.session import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def connected_components(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_close_pairs(fingerprints, max_distance: int):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_near_duplicate_groups_match_brute_force(spark, no_broadcasts):
    words = generate_text(1, 600).split()
    near_duplicates = [
        (n, " ".join(words[:n] + ["changed"] + words[n + 1 :]))
        for n in range(10, 300, 10)
    ]
    rows = [
        *near_duplicates,
        (5, generate_text(2).upper().replace("É", "é").replace("Ö", "ö")),
        (6, generate_text(2)),
        *EDGE_CASE_ROWS,
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = connected_components(fingerprints, find_close_pairs(fingerprints, 3))
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(fp):
        ids = (
            doc_id
            for doc_id, other in doc_fingerprints
            if other in groups[fp] and doc_id is not None
        )
        return min(ids, default=None)

    expected = [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints]
    assert_rows_equal(near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize(("distance", "parts"), [(3, None), (3, 2), (5, 3), (0, None)])
def test_spanning_edges_preserve_connected_components(spark, distance, parts):
    rng = random.Random(distance)
    fingerprints = set()
    for noisy_bits, cluster_size in [
        (range(12), 500),
        (range(64), 300),
        *[(range(64), 6)] * 40,
    ]:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(noisy_bits, rng.randint(0, 5))
            fingerprints.add(
                to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits))
            )
    df = create_local_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = find_spanning_edges(df, distance, parts, tile_rows=100).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1)
    thresholds, total_costs = allocate_thresholds(costs)
    allocations = [a for a in itertools.product(range(5), repeat=3) if sum(a) == 4]
    for query in range(50):
        optimal = min(
            allocations, key=lambda allocation: costs[range(3), allocation, query].sum()
        )
        assert tuple(thresholds[:, query] + 1) == optimal
        assert total_costs[query] == pytest.approx(
            costs[range(3), optimal, query].sum()
        )


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(0, 2, (2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.1)
    bit_groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    ids = sorted(
        (row.doc_id for row in collect_and_check_columns(deduped_df)),
        key=lambda doc_id: doc_id or 0,
    )
    assert ids == [-(2**63), None, 9001, 9004, 9005, 9006, 9007, 9008, 9008]
