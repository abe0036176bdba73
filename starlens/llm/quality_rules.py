"""Rule-based quality filtering using per-language character and word distributions.

Each language profile has two reference histograms, one over character classes and one over the
most common words. Documents are compared with them using the Jensen-Shannon distance, which ranges
from 0 for identical histograms to 1 for disjoint ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starlens.llm.batches import (
    TokenizedWords,
    buffers,
    map_texts,
    splitmix64,
    concat_ranges,
    struct_array,
    split_text_batches,
    hash_windows,
)
from starlens.llm.frames import sanitize_text, with_struct_fields
from starlens.sources.storage import spill

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "other",
)
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WORD_PUNCTUATION = ".,;:!?\"'()[]«»“”„‘’¿¡"


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of the `CHARACTER_CLASSES` and the most common words in a language."""

    language: str
    classes: dict[str, float]
    words: dict[str, float]


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum allowed distances between a document and its reference profile.

    Each check is skipped for texts below its minimum length. Otherwise, the squared limit is
    increased by `noise * bins / length` to allow for sampling noise in short texts.
    """

    char_distance: float = 0.17
    word_distance: float = 0.3
    min_chars: int = 200
    min_words: int = 50
    noise: float = 0.4


def fit_language_profiles(
    docs: DataFrame, max_vocab_size: int = 20
) -> list[LanguageProfile]:
    """Fit one profile per `lang` value, ordered by total word count descending.

    Only documents that pass the base rules and have a symbol-to-word ratio below 0.1 are counted.
    A null or missing `lang` is treated as "". Each profile keeps at most `max_vocab_size` words.
    """
    lang = coalesce("lang", lit("")) if "lang" in docs.columns else lit("")
    partial_counts_df = docs.select(lang.alias("lang"), sanitize_text()).mapInArrow(
        _compute_profile_counts, "lang string, is_word boolean, item string, count long"
    )
    counts_df = spill(
        partial_counts_df.groupBy("lang", "is_word", "item").agg(
            F.sum("count").alias("count")
        )
    )
    totals_df = counts_df.groupBy("lang").agg(
        expr("sum(if(is_word, 0, count)) AS chars"),
        expr("sum(if(is_word, count, 0)) AS words"),
    )
    language_totals = sorted(
        totals_df.collect(), key=lambda row: (-row.words, row.lang)
    )
    rank = expr(
        "row_number() OVER (PARTITION BY lang, is_word ORDER BY count DESC, item)"
    )
    top_items_df = (
        counts_df.withColumn("place", rank)
        .filter(f"place <= {max(max_vocab_size, len(CHARACTER_CLASSES))}")
        .filter(f"place <= {max_vocab_size} OR NOT is_word")
    )
    references = {
        row.lang: (LanguageProfile(row.lang, {}, {}), row) for row in language_totals
    }
    for language, is_word, item, count, _ in sorted(top_items_df.collect()):
        reference, total = references[language]
        if is_word:
            reference.words[item] = count / total.words
        else:
            reference.classes[item] = count / total.chars
    return [reference for reference, _ in references.values()]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add quality metrics computed over the full text, and the pass/fail flag `kept`.

    The base metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by repeated 5-grams).
    `base_failed` is true if the text is null, has fewer than 10 words, or over 20% are repeated.

    `reference_lang` is the language of the nearest profile, with ties going to the first, so an
    incorrect `lang` has no effect. A document is kept if it passes the base rules and both
    `char_distance` and `word_distance` are within `limits`. If `references` is empty, those three
    columns are null and only the base rules apply. Duplicate rows get identical results, other
    columns pass through, and empty input returns an empty result.
    """
    quality_struct = map_texts(
        partial(_evaluate_texts, references=list(references), limits=limits),
        sanitize_text(),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean,"
        " reference_lang string, char_distance double, word_distance double",
    )
    return with_struct_fields(docs, quality_struct)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the base-2 distance between each row of `counts` and the `reference` distribution."""
    freqs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((freqs + reference) / 2) - (entropy(freqs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


class _TextMetrics:
    """Metrics for a batch of texts, shared by profile fitting and quality evaluation."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedWords(texts)
        self.terms = pc.utf8_lower(pc.utf8_trim(self.words.spellings, WORD_PUNCTUATION))
        self.classes = _count_character_classes(texts)
        self.symbols = self.classes[:, CHARACTER_CLASSES.index("symbol")]
        self.repeated = _count_repeated_words(self.words)
        too_short = self.words.counts < MIN_WORDS
        self.failed = too_short | (
            100 * self.repeated > MAX_REPEAT_PERCENT * self.words.counts
        )

    def nearest(self, references: list[LanguageProfile]) -> tuple[np.ndarray, ...]:
        """Return each text's nearest profile index (first on ties) and char and word distances."""
        nearest_index = np.zeros(len(self.failed), np.int64)
        best_distances = np.full((2, len(self.failed)), np.inf)
        for i, (reference, word_counts) in enumerate(self._word_counts(references)):
            word_freqs = [
                *reference.words.values(),
                max(1 - sum(reference.words.values()), 0),
            ]
            class_freqs = [
                reference.classes.get(name, 0.0) for name in CHARACTER_CLASSES
            ]
            char_distance = jensen_shannon_distance(self.classes, np.array(class_freqs))
            word_distance = jensen_shannon_distance(word_counts, np.array(word_freqs))
            is_closer = char_distance + word_distance < best_distances.sum(axis=0)
            nearest_index[is_closer] = i
            best_distances[:, is_closer] = (
                char_distance[is_closer],
                word_distance[is_closer],
            )
        return nearest_index, *best_distances

    def _word_counts(
        self, references: list[LanguageProfile]
    ) -> Iterator[tuple[LanguageProfile, np.ndarray]]:
        """Yield each profile with per-text counts of its words, plus an out-of-vocabulary bin.

        Words are counted once for all profiles, since there may be thousands of profiles.
        """
        vocab = dict.fromkeys(
            word for reference in references for word in reference.words
        )
        word_to_id = {word: i for i, word in enumerate(vocab)}
        term_ids = pc.index_in(
            self.terms, pa.array(list(vocab), self.terms.type)
        ).fill_null(-1)
        token_ids = term_ids.to_numpy().astype(np.int64)[self.words.codes]
        pairs = (token_ids << 32 | self.words.text_no)[token_ids >= 0]
        pairs, counts = np.unique(pairs, return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(vocab) + 1))
        for reference in references:
            word_ids = np.array(
                [word_to_id[word] for word in reference.words], np.int64
            )
            sizes = offsets[word_ids + 1] - offsets[word_ids]
            pair_indices = concat_ranges(offsets[word_ids], sizes)
            bins = np.repeat(np.arange(len(word_ids)), sizes)
            word_counts = np.zeros((len(self.failed), len(word_ids) + 1), np.int64)
            word_counts[pairs[pair_indices] & 0xFFFFFFFF, bins] = counts[pair_indices]
            word_counts[:, -1] = self.words.counts - word_counts.sum(axis=1)
            yield reference, word_counts


def _evaluate_texts(
    texts: pa.Array, references: list[LanguageProfile], limits: DivergenceLimits
) -> pa.Array:
    metrics = _TextMetrics(texts)
    n_words = metrics.words.counts
    n_chars = metrics.classes.sum(axis=1)
    keep_mask = ~metrics.failed
    language = pa.nulls(len(texts), pa.string())
    char_distance = word_distance = pa.nulls(len(texts), pa.float64())
    if references:
        nearest_index, char_distance, word_distance = metrics.nearest(references)
        language = pa.array([reference.language for reference in references]).take(
            nearest_index
        )
        word_bins = np.array([len(reference.words) + 1 for reference in references])[
            nearest_index
        ]
        char_bins = len(CHARACTER_CLASSES)
        for distance, limit, bins, length, min_length in (
            (char_distance, limits.char_distance, char_bins, n_chars, limits.min_chars),
            (word_distance, limits.word_distance, word_bins, n_words, limits.min_words),
        ):
            max_divergence = limit**2 + limits.noise * bins / np.maximum(length, 1)
            keep_mask &= (length < min_length) | (distance**2 <= max_divergence)
    return struct_array(
        n_words=n_words,
        word_chars=n_chars - metrics.classes[:, CHARACTER_CLASSES.index("space")],
        n_symbols=metrics.symbols,
        n_dup_lines=[
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        n_repeat_words=metrics.repeated,
        base_failed=metrics.failed,
        kept=keep_mask,
        reference_lang=language,
        char_distance=char_distance,
        word_distance=word_distance,
    )


def _compute_profile_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        metrics = _TextMetrics(batch["text"])
        words = metrics.words
        languages = batch["lang"].dictionary_encode()
        lang_ids = languages.indices.to_numpy().astype(np.int64)
        is_valid = ~metrics.failed & (10 * metrics.symbols < words.counts)

        pairs = (lang_ids[words.text_no] << 32 | words.codes)[is_valid[words.text_no]]
        pairs, word_counts = np.unique(pairs, return_counts=True)
        class_counts = np.zeros(
            (len(languages.dictionary), len(CHARACTER_CLASSES)), np.int64
        )
        np.add.at(class_counts, lang_ids[is_valid], metrics.classes[is_valid])
        rows, cols = class_counts.nonzero()
        for is_word, item_lang_ids, items, counts in (
            (True, pairs >> 32, metrics.terms.take(pairs & 0xFFFFFFFF), word_counts),
            (
                False,
                rows,
                pa.array(CHARACTER_CLASSES).take(cols),
                class_counts[rows, cols],
            ),
        ):
            lang_names = languages.dictionary.take(item_lang_ids)
            columns = [
                lang_names,
                np.full(len(counts), is_word),
                items.cast(lang_names.type),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "is_word", "item", "count"])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in WHITESPACE:
        class_name = "space"
    elif character in SYMBOLS:
        class_name = "symbol"
    elif category[0] in "LM":
        class_name = {"Ll": "lower", "Lu": "upper"}.get(category, "letter")
    else:
        class_name = {"N": "digit", "P": "punctuation"}.get(category[0], "other")
    return CHARACTER_CLASSES.index(class_name)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.int32)
    class_lookup[code_points] = 1
    for code_point in np.flatnonzero(class_lookup).tolist():
        class_lookup[code_point] = _classify_character(chr(code_point))
    num_classes = len(CHARACTER_CLASSES)
    row_offsets = np.arange(len(texts), dtype=np.int32) * num_classes
    flat_indices = (
        np.repeat(row_offsets, pc.utf8_length(texts).to_numpy())
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedWords) -> np.ndarray:
    """Count each text's words in repeated n-grams, verifying hash matches by exact comparison."""
    text_ids = words.text_no
    offsets = np.arange(REPEAT_WINDOW)
    hashes = hash_windows(splitmix64(text_ids << 32 | words.codes), REPEAT_WINDOW)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[_is_duplicated(hashes[starts])]
    ngram_ids = text_ids[starts]
    for offset in offsets:
        _, ngram_ids = np.unique(
            ngram_ids << 32 | words.codes[starts + offset], return_inverse=True
        )
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[starts[_is_duplicated(ngram_ids), None] + offsets] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_positions]] = is_duplicate[order[tie_positions + 1]] = True
    return is_duplicate
