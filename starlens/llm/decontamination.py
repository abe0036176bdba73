"""Detect benchmark items in documents, verbatim or with substituted numbers, names and units.

Items and documents are split into token windows (n-grams), in both literal and template form (see
`templates`), and joined on the window hash. Template matches aligned at the same offset form one
occurrence of the item, which counts only if its slots are substituted consistently: original and
replacement names must map one-to-one.

A size-bounded Bloom filter prunes non-matching windows before the join, so the corpus is scanned
but not shuffled, and the benchmark can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from starlens.llm.batches import sizes_to_offsets, split_text_batches
from starlens.llm.frames import (
    document_key,
    filter_by_document_keys,
    aggregate_batch_arrays,
    sanitize_text,
    join_findings,
)
from starlens.llm.templates import (
    NAME,
    NUMBER,
    TYPE_MASK,
    UNIT,
    TokenizedTexts,
    tokenize_texts,
    build_token_cache,
)
from starlens.operators.lookups import MaterializedLookup
from starlens.sources.storage import spill

BLOOM_BITS_PER_WINDOW = 128
MAX_BLOOM_BITS = 1 << 28

# Odd multipliers, each of which maps a hash to one bit of the Bloom filter.
BLOOM_HASH_MULTIPLIERS = (1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)

# `position` and `width` count literal or template symbols; `length`, `first`, `last` count tokens.
WINDOW_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, length int, first int, last int,"
    " position int, width int, window long, slots array<long>"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are `window` tokens wide, or the item's length if that is shorter. They need `min_words`
    fixed tokens, so shorter items and placeholder-only sequences never match. A window with fewer
    fixed tokens matches only if enough surrounding context also matches to make up the difference.
    Matching windows must cover `min_tokens` of the item's tokens or the fraction `min_coverage` of
    them. Two numbers in an item may be equal by chance, so up to `number_conflicts` inconsistent
    number substitutions are allowed.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.7
    number_conflicts: int = 1


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per `document` key and benchmark item (`item_id`, `text`) it contains.

    `matched_tokens` and `coverage` measure how much of the item matched, and `reparameterised`
    flags a changed value in the matched part. Null and empty texts never match. Duplicate rows on
    either side count once, and null ids are treated like any other id.
    """
    items = benchmark.select(col("item_id").alias("doc_id"), "text")
    index = MaterializedLookup(
        _select_key_and_text(items).mapInArrow(
            partial(_extract_item_windows, rules=rules), WINDOW_SCHEMA
        )
    )
    widths = [row.width for row in index.rows.select("width").distinct().collect()]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))
    extract_candidates = partial(
        _extract_candidate_windows, widths=widths, bloom=bloom, rules=rules
    )
    windows = _select_key_and_text(docs).mapInArrow(extract_candidates, WINDOW_SCHEMA)
    candidates = windows.selectExpr(
        "window", "document AS found_in", "position AS found_at", "slots AS fillers"
    )
    matches = index.join_to(spill(candidates), ["window"], "found_in")
    return _find_consistent_occurrences(matches, rules).transform(
        _aggregate_leaks, rules
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Annotate each document with a summary of its `find_leaks` results.

    Adds `contaminated`, the sorted `item_ids`, the maximum `coverage`, and whether any item was
    `reparameterised`. Clean, null and empty documents get false, an empty array, 0 and false. Long
    texts are searched in full, duplicate rows each get the result, and other columns pass through.
    An empty benchmark flags no documents.
    """
    leaks_by_document = find_leaks(docs, benchmark, rules).groupBy("document")
    findings = leaks_by_document.agg(
        expr("sort_array(collect_set(item_id)) AS item_ids"),
        expr("max(coverage) AS coverage"),
        expr("max(reparameterised) AS reparameterised"),
    )
    return join_findings(
        docs,
        findings,
        lambda finding: {
            "contaminated": finding.isNotNull(),
            "item_ids": coalesce(finding["item_ids"], array()),
            "coverage": coalesce(finding["coverage"], lit(0.0)),
            "reparameterised": coalesce(finding["reparameterised"], lit(False)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents in which `find_leaks` detects an item, leaving the columns unchanged."""
    contaminated_keys = MaterializedLookup(
        find_leaks(docs, benchmark, rules).select("document").distinct()
    )
    return filter_by_document_keys(docs, contaminated_keys.hinted, "anti")


def _find_consistent_occurrences(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Group matches into occurrences and keep those with consistent slot substitutions.

    Windows without slots are grouped separately, so conflicts never cause them to be dropped.
    """
    occurrences = matches.groupBy(
        "found_in",
        col("document").alias("item"),
        "length",
        expr("found_at - position AS shift"),
        expr("size(slots) > 0 AS has_slots"),
    ).agg(
        expr(f"{_array_union_agg('sequence(first, last)')} AS covered"),
        expr(f"{_array_union_agg('arrays_zip(slots, fillers)')} AS refills"),
    )

    def count_conflicts(slot_type: int, side: str) -> str:
        """Return SQL counting the pairings beyond the first for each value on `side`."""
        values = f"filter(refills.{side}, value -> (value & {TYPE_MASK}) = {slot_type})"
        return f"size({values}) - size(array_distinct({values}))"

    return occurrences.filter(
        f"{count_conflicts(NAME, 'slots')} = 0 AND {count_conflicts(NAME, 'fillers')} = 0"
        f" AND {count_conflicts(UNIT, 'slots')} = 0"
        f" AND {count_conflicts(NUMBER, 'slots')} <= {rules.number_conflicts}"
    )


def _aggregate_leaks(occurrences: DataFrame, rules: MatchRules) -> DataFrame:
    match_stats = occurrences.groupBy("found_in", "item", "length").agg(
        expr(f"size({_array_union_agg('covered')}) AS matched_tokens"),
        expr("max(refills.slots <> refills.fillers) AS reparameterised"),
    )
    return match_stats.selectExpr(
        "found_in AS document",
        "item.doc_id AS item_id",
        "matched_tokens",
        "matched_tokens / length AS coverage",
        "reparameterised",
    ).filter(
        f"matched_tokens >= {rules.min_tokens} OR coverage >= {rules.min_coverage}"
    )


def _array_union_agg(array_expr: str) -> str:
    return f"array_distinct(flatten(collect_set({array_expr})))"


def _select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), sanitize_text())


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    cache = build_token_cache()
    for batch in split_text_batches(batches):
        # Template windows need at least one slot, or they would duplicate the literal windows.
        for min_slots, tokenized in enumerate(tokenize_texts(batch["text"], cache)):
            lengths = np.diff(tokenized.offsets)
            widths = np.repeat(np.minimum(lengths, rules.window), lengths)
            for width in range(rules.min_words, rules.window + 1):
                hashes = tokenized.windows(width)
                starts = np.flatnonzero(widths[: len(hashes)] == width)
                slot_range = range(min_slots, width - rules.min_words + 1)
                yield _build_window_batch(
                    batch, tokenized, hashes[starts], starts, width, slot_range
                )
            if min_slots:
                width = rules.window
                slot_range = range(min_slots, rules.window + 1)
                for hashes, starts in tokenized.windows_in_context(
                    width, rules.min_words
                ):
                    yield _build_window_batch(
                        batch, tokenized, hashes, starts, width, slot_range
                    )


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    widths: list[int],
    bloom: Broadcast,
    rules: MatchRules,
) -> Iterator[pa.RecordBatch]:
    cache = build_token_cache()
    for batch in split_text_batches(batches):
        for min_slots, tokenized in enumerate(tokenize_texts(batch["text"], cache)):
            for width in widths:
                hashes = tokenized.windows(width)
                starts = _probe_bloom_filter(hashes, bloom.value)
                slot_range = range(min_slots, width + 1)
                yield _build_window_batch(
                    batch, tokenized, hashes[starts], starts, width, slot_range
                )
            if min_slots:
                width = rules.window
                slot_range = range(min_slots, rules.window + 1)
                for hashes, starts in tokenized.windows_in_context(
                    width, rules.min_words
                ):
                    hits = _probe_bloom_filter(hashes, bloom.value)
                    yield _build_window_batch(
                        batch, tokenized, hashes[hits], starts[hits], width, slot_range
                    )


def _build_window_batch(
    batch: pa.RecordBatch,
    tokenized: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    slot_range: range,
) -> pa.RecordBatch:
    """Build a batch of the windows that lie within one text and have a slot count in range."""
    in_bounds, text_idx = tokenized.locate(starts, width)
    hashes = hashes[in_bounds]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    slots = tokenized.slots_at(starts, width)
    slot_counts = np.count_nonzero(slots, axis=1)
    allowed = np.isin(slot_counts, slot_range)
    starts = starts[allowed]
    text_idx = text_idx[allowed]
    slots = slots[allowed]
    text_starts = tokenized.places[tokenized.offsets]
    position_columns = {
        "length": np.diff(text_starts)[text_idx],
        "first": tokenized.places[starts] - text_starts[text_idx],
        "last": tokenized.places[starts + width] - text_starts[text_idx] - 1,
        "position": starts - tokenized.offsets[text_idx],
        "width": np.full(len(starts), width),
    }
    slot_offsets = sizes_to_offsets(slot_counts[allowed]).astype(np.int32)
    return pa.record_batch(
        {
            "document": batch["document"].take(text_idx),
            **{
                name: values.astype(np.int32)
                for name, values in position_columns.items()
            },
            "window": hashes[allowed].view(np.int64),
            "slots": pa.ListArray.from_arrays(
                slot_offsets, slots[slots != 0].view(np.int64)
            ),
        }
    )


def _build_bloom_filter(index: MaterializedLookup) -> np.ndarray:
    target_bits = BLOOM_BITS_PER_WINDOW * (index.count + 1)
    num_words = min(1 << target_bits.bit_length(), MAX_BLOOM_BITS) // 64

    def build_partial_filter(batch: pa.RecordBatch) -> np.ndarray:
        bitset = np.zeros(num_words, np.uint64)
        for multiplier in BLOOM_HASH_MULTIPLIERS:
            np.bitwise_or.at(
                bitset,
                *_locate_bloom_bit(
                    batch["window"].to_numpy().view(np.uint64), multiplier, num_words
                ),
            )
        return bitset.view(np.int64)

    return aggregate_batch_arrays(
        index.rows.select("window"), build_partial_filter, num_words, "bit_or"
    ).view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    candidates = np.arange(len(hashes))
    for multiplier in BLOOM_HASH_MULTIPLIERS:
        word_indices, masks = _locate_bloom_bit(
            hashes[candidates], multiplier, len(bloom)
        )
        candidates = candidates[bloom[word_indices] & masks != 0]
    return candidates


def _locate_bloom_bit(
    hashes: np.ndarray, multiplier: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask in a filter of `num_words` 64-bit words."""
    bit_indices = (hashes * np.uint64(multiplier)) >> np.uint64(
        59 - num_words.bit_length()
    )
    return (bit_indices >> np.uint64(6)).view(np.int64), np.uint64(1) << (
        bit_indices & np.uint64(63)
    )
