"""Extract the main text of a web page as the token span with the highest total score.

Words score above zero and tags below, based on how often their kind was content in labelled pages,
and a single pass finds the best span. See Pasternack and Roth, "Extracting article text from the
web with maximum subsequence segmentation", WWW 2009.

A token's kind combines its name and its zone: "inside" or "outside" the page's content landmark
(<article> or <main>), or "unmarked" on a page without one. Pages with a landmark are also counted
with the landmark masked, which provides training data for the "unmarked" weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starlens.llm.batches import map_texts
from starlens.llm.frames import hash_uniform, sanitize_text
from starlens.llm.html_tokens import BLOCK_TAGS, LANDMARK_TAGS, Token, tokenize
from starlens.session import get_shuffle_partitions
from starlens.sources.storage import spill

MAX_TRAINING_PAGES = 2_000

# Prior settings: tags used for page layout rather than text, and the prior's pseudo-count in tokens.
LAYOUT_TAGS = frozenset("article body center div furniture html main section".split())
PRIOR_TOKENS = 20
MAX_PROBABILITY = 0.999

# (is_word, zone, name)
TokenKind = tuple[bool, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """The (content, total) counts of each token kind in the labelled pages."""

    counts: dict[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def weight(self, kind: TokenKind) -> float:
        """Return -log P(not content) for a word and log P(content) for a tag."""
        content_count, total_count = self.counts.get(kind, (0, 0))
        probability = (content_count + PRIOR_TOKENS * _content_prior(*kind)) / (
            total_count + PRIOR_TOKENS
        )
        probability = min(max(probability, 1 - MAX_PROBABILITY), MAX_PROBABILITY)
        return -math.log(1 - probability) if kind[0] else math.log(probability)


def fit_token_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = MAX_TRAINING_PAGES
) -> TokenWeights:
    """Fit weights on `max_pages` labelled pages, however rare they are, or on all if there are fewer.

    `label` names a column with the ground-truth main text, one block per line. If it is absent or
    null, the page's single <article> or <main> is used as the label. Pages with neither are skipped.
    """
    label_col = (col(label) if label else lit(None)).cast("string").alias("truth")
    sample_df = _sample_labelled_pages(
        pages.select(sanitize_text("html"), label_col), max_pages
    )
    num_partitions = min(
        get_shuffle_partitions(pages.sparkSession), math.ceil(max_pages / 250)
    )
    counts_df = sample_df.repartition(max(num_partitions, 1)).mapInArrow(
        _count_token_kinds,
        "is_word boolean, zone string, name string, content long, total long",
    )
    totals = (
        counts_df.groupBy("is_word", "zone", "name").sum("content", "total").collect()
    )
    return TokenWeights({row[:3]: row[3:] for row in totals})


def extract_main_text(html_col: str, weights: TokenWeights) -> Column:
    """Extract the main text of each page in `html_col`, with its blocks in order, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. Menus,
    ads, comments and other boilerplate are removed, even in the middle of the article. A page that
    is null or has no content returns "". Ties between spans go to the first. Pages of any length or
    nesting depth and malformed markup are supported. Duplicate pages produce the same text, no
    other column is read, and empty input produces empty output.
    """
    return map_texts(
        partial(_extract_main_texts, weights=weights), sanitize_text(html_col), "string"
    )


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the first contiguous range with the highest sum, or an empty one if no sum is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, position + 1)
            best_sum = running_sum
    return best_span


def _extract_main_texts(pages: pa.Array, weights: TokenWeights) -> pa.Array:
    get_weight = cache(weights.weight)
    texts = []
    for html in pages.to_pylist():
        tokens, landmark_span = tokenize(html)
        best_span = find_max_subarray(
            [
                count * get_weight(kind)
                for kind, count in _iter_token_kinds(tokens, landmark_span)
            ]
        )
        texts.append(
            "\n".join(
                text
                for block_span, text in _blocks(tokens)
                if _ranges_overlap(block_span, best_span)
            )
        )
    return pa.array(texts, pa.string())


def _sample_labelled_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample, by content hash, up to `limit` distinct pages with a `truth` or a content landmark.

    Detecting a landmark requires parsing, so only a fraction of the pages that pass a regex
    prefilter is parsed. The fraction grows until it yields enough labelled pages or covers them all.
    """
    has_truth = col("truth").isNotNull()
    sample_key = hash_uniform(*pages.columns)
    candidates_df = pages.filter(
        has_truth | col("html").rlike(f"(?i)<({'|'.join(LANDMARK_TAGS)})")
    )
    is_labelled = has_truth | map_texts(_has_content_landmark, col("html"), "boolean")
    fraction = (1.2 * limit + 100) / max(candidates_df.count(), 1)
    while True:
        labelled_df = candidates_df.filter(sample_key < fraction).filter(is_labelled)
        sample_df = spill(labelled_df.distinct().orderBy(sample_key).limit(limit))
        if fraction >= 1 or sample_df.count() == limit:
            return sample_df
        fraction *= 4


def _has_content_landmark(pages: pa.Array) -> pa.Array:
    return pa.array(
        [tokenize(html)[1] is not None for html in pages.to_pylist()], pa.bool_()
    )


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        tokens, landmark_span = tokenize(page["html"])
        content_span = (
            landmark_span
            if page["truth"] is None
            else _locate_main_text(page["truth"], tokens)
        )
        if content_span is None:
            continue
        for zone_span in {landmark_span, None}:
            for position, (kind, count) in enumerate(
                _iter_token_kinds(tokens, zone_span)
            ):
                total_counts[kind] += count
                content_counts[kind] += count * (position in content_span)
    if total_counts:
        columns = zip(
            *(
                (*kind, content_counts[kind], count)
                for kind, count in total_counts.items()
            )
        )
        column_names = ["is_word", "zone", "name", "content", "total"]
        yield pa.record_batch([list(column) for column in columns], column_names)


def _iter_token_kinds(
    tokens: list[Token], landmark_span: range | None
) -> Iterator[tuple[TokenKind, int]]:
    """Yield each token's kind and count (its words, or 1 for a tag). At most a few hundred kinds exist."""
    for position, token in enumerate(tokens):
        name = token.name
        if landmark_span is None:
            zone = "unmarked"
            name = "div" if name in LANDMARK_TAGS else name
        else:
            zone = "inside" if position in landmark_span else "outside"
        if token.text is not None:
            yield (True, zone, name), token.words
        elif name in BLOCK_TAGS or name in ("a", "furniture"):
            yield (False, zone, name), 1
        else:
            yield (False, zone, "inline"), 1


def _content_prior(is_word: bool, zone: str, name: str) -> float:
    if zone != "unmarked":
        return 0.95 if zone == "inside" else 0.02
    if name in LAYOUT_TAGS:
        return 0.5 if is_word else 0.1
    return 0.2 if name == "a" else 0.9


def _blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    start = 0
    for end, token in enumerate([*tokens, Token("html", True)]):
        if token.ends_block:
            if text := " ".join(
                "".join(
                    block_token.text or "" for block_token in tokens[start:end]
                ).split()
            ):
                yield range(start, end), text
            start = end + 1


def _locate_main_text(main_text: str, tokens: list[Token]) -> range:
    """Return the token span from the first to the last block of the ground-truth `main_text`."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    matched_spans = [
        block_span for block_span, text in _blocks(tokens) if text in lines
    ]
    return (
        range(matched_spans[0].start - 1, matched_spans[-1].stop + 1)
        if matched_spans
        else range(0)
    )


def _ranges_overlap(a: range, b: range) -> bool:
    return max(a.start, b.start) < min(a.stop, b.stop)
