"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from starlens.llm.batches import map_texts
from starlens.llm.frames import document_key, filter_by_document_keys
from starlens.llm.hamming_join import find_spanning_edges
from starlens.operators.components import connected_components
from starlens.operators.lookups import MaterializedLookup
from starlens.sources.storage import spill

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts.
    Text with fewer than `shingle_words` words is a single shingle; null or blank text gives 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`, so
    all blank texts fall in one group. Rows with null ids are linked like any other; a group with
    only null ids has a null `component_id`. Duplicate rows are preserved, long texts are not
    truncated, other columns are not read, and empty input gives empty output.
    """
    grouped_df = _assign_canonical_documents(docs, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by the lowest text hash, then arbitrarily among rows with the same id and text.
    """
    grouped_df = _assign_canonical_documents(docs, shingle_words, max_distance)
    counts_df = grouped_df.groupBy("document", "keeper").count()
    duplicates_df = MaterializedLookup(
        counts_df.filter("document <> keeper OR count > 1")
    ).hinted
    canonical_copies_df = filter_by_document_keys(
        docs, duplicates_df.filter("document = keeper"), "semi"
    )
    deduplicated_df = canonical_copies_df.dropDuplicates(["doc_id", "text"])
    return filter_by_document_keys(docs, duplicates_df, "anti").union(deduplicated_df)


def _assign_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and canonical document key (`keeper`)."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = spill(docs.select(document_key(), fingerprint))
    first_doc_expr = (
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS first"
    )
    distinct_df = spill(
        fingerprints_df.groupBy("fingerprint").agg(
            expr(first_doc_expr), expr("count(*) AS copies")
        )
    )

    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicates_df = spill(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_lookup = MaterializedLookup(
        duplicates_df.groupBy("component").agg(expr("min(first).document AS keeper"))
    )
    canonical_df = canonical_lookup.join_to(
        duplicates_df, ["component"], "fingerprint"
    ).select("fingerprint", "keeper")
    joined_df = MaterializedLookup(canonical_df).join_to(
        fingerprints_df, ["fingerprint"], "document", "left"
    )
    return joined_df.withColumn("keeper", coalesce("keeper", "document"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)
