"""Tokenization that separates a question's fixed template wording from its slot values."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash

from starlens.llm.batches import (
    WordCache,
    TokenizedWords,
    buffers,
    splitmix64,
    sizes_to_offsets,
    hash_windows,
)

# Token layout: a 61-bit value hash, a flag that is set unless punctuation follows, and the type.
WORD, NUMBER, NAME, UNIT = range(4)
TYPE_MASK, RUNS_ON, FLAG_BITS = 0b011, 0b100, 3

# Must be odd so that its powers are invertible modulo 2**64.
POSITION_HASH_MULTIPLIER = 0xD6E8FEB86659FD93

TOKEN_PATTERN = regex.compile(
    r"\d+(?:[.,:/]\d+)*|[\p{Sc}%°]|[\p{Han}\p{Hiragana}\p{Katakana}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    regex.V1,
)

NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half""".split()
)

# Units of length, weight, volume, time, speed, money and proportion. Plurals in -s also match.
UNITS = frozenset(
    """mm cm km ft mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet yard mile mg kg oz lb lbs gram kilogram ounce pound ton tonne ml liter
    litre pint quart gallon cup second minute hour day week month year mph kph dollar euro cent
    penny pence yen rupee peso usd eur percent degree""".split()
)

# Words that are capitalised at the start of a sentence but are never treated as names.
SENTENCE_STARTERS = frozenset(
    """a an the this that these those there it he she they we you i his her their its our your my
    each every all some both no if when while after before since because although then so but and
    or now also in on at of for from to with by as how what which who whom whose why where is are
    was were do does did can could would should has have had let find solve calculate compute
    determine suppose assume given consider explain write show prove""".split()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as one flat array of `symbols`, delimited by `offsets`.

    `slots` holds the typed value of each placeholder, or 0 for a fixed word. `places` holds the
    index of each symbol's first token, followed by the total token count.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    places: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """Hash the window starting at each symbol, including windows that cross a text boundary."""
        return hash_windows(self.symbols, width)

    def windows_in_context(
        self, width: int, min_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashes and start offsets of windows with fewer than `min_words` fixed words.

        Each window is extended within its text until it has `min_words` fixed words, and is hashed
        once per left/right split of the missing words. Two windows therefore share a hash if they
        have the same offset in identical spans with enough fixed words, regardless of span length.
        """
        word_positions = np.flatnonzero(self.slots == 0)
        words_before = sizes_to_offsets(self.slots == 0)
        starts = np.flatnonzero(
            words_before[width:] - words_before[:-width] < min_words
        )
        in_bounds, text_idx = self.locate(starts, width)
        if not in_bounds.any():
            return
        missing = min_words - (words_before[starts + width] - words_before[starts])
        text_start, text_end = (
            words_before[self.offsets[text_idx + step]] for step in (0, 1)
        )

        # Polynomial hash: each symbol is weighted by its offset from the start of the window.
        powers = np.full(
            len(self.symbols), POSITION_HASH_MULTIPLIER, np.uint64
        ).cumprod()
        prefix_sums = np.append(np.uint64(0), (self.symbols * powers).cumsum())
        inverse_powers = np.uint64(
            pow(POSITION_HASH_MULTIPLIER, -1, 1 << 64)
        ) ** starts.astype(np.uint64)
        for left_count in range(min_words + 1):
            first = words_before[starts] - left_count
            valid = (
                in_bounds
                & (left_count <= missing)
                & (first >= text_start)
                & (first + min_words <= text_end)
            )
            left = np.minimum(word_positions[first[valid]], starts[valid])
            right = np.maximum(
                word_positions[first[valid] + min_words - 1] + 1, starts[valid] + width
            )
            yield splitmix64(
                (prefix_sums[right] - prefix_sums[left]) * inverse_powers[valid]
            ), starts[valid]

    def locate(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each window lies within one text, and the index of its starting text."""
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        return starts + width <= self.offsets[text_idx + 1], text_idx

    def slots_at(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the `slots` of the given windows, one row per window."""
        return self.slots[starts[:, None] + np.arange(width)]


def tokenize_texts(
    texts: pa.Array, cache: WordCache
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokenizations. Token values ignore case and punctuation.

    In a template, each number, name and unit becomes one placeholder for its type, even if it spans
    several words: "Mary Ann", "two hundred" and "km/hour" fill one slot each.
    """
    words = TokenizedWords(texts)
    packed, word_offsets = buffers(cache(words.spellings).take(words.codes))
    tokens = packed.view(np.uint64)
    offsets = word_offsets[sizes_to_offsets(words.counts)] // 8
    values = tokens >> FLAG_BITS
    types = (tokens & TYPE_MASK).astype(np.uint8)
    literal = TokenizedTexts(
        values, offsets, np.zeros(len(tokens), np.uint64), np.arange(len(tokens) + 1)
    )

    is_start = np.ones(len(tokens) + 1, bool)
    is_start[1:-1] = (
        (types[1:] == WORD) | (types[1:] != types[:-1]) | (tokens[:-1] & RUNS_ON == 0)
    )
    is_start[offsets] = True
    token_offsets = np.flatnonzero(is_start)
    symbols = values[is_start[:-1]]
    types = types[is_start[:-1]]
    slot_indices = np.flatnonzero(types)

    # Identify a name by its last word, as the previous one may just be a capitalised first word.
    prefix_sums = np.append(np.uint64(0), values.cumsum())
    ends = token_offsets[slot_indices + 1]
    starts = np.where(
        types[slot_indices] == NAME, ends - 1, token_offsets[slot_indices]
    )
    slots = np.zeros(len(symbols), np.uint64)
    slots[slot_indices] = (
        prefix_sums[ends] - prefix_sums[starts]
    ) << FLAG_BITS | types[slot_indices]
    symbols[slot_indices] = splitmix64(types[slot_indices])
    return literal, TokenizedTexts(
        symbols, np.searchsorted(token_offsets, offsets), slots, token_offsets
    )


def build_token_cache() -> WordCache:
    return WordCache(lambda words: [b"".join(_tokenize_word(word)) for word in words])


def _tokenize_word(word: str) -> Iterator[bytes]:
    word = unicodedata.normalize("NFKC", word)
    for match in TOKEN_PATTERN.finditer(word):
        text = match[0]
        next_char = word[match.end() : match.end() + 1]
        value = text.casefold()
        if value[0].isdigit() or value in NUMBER_WORDS:
            token_type = NUMBER
        elif (
            not value[0].isalpha() or value in UNITS or value.removesuffix("s") in UNITS
        ):
            token_type, value = UNIT, value.removesuffix("s")
        elif (
            text[0].isupper() and not text.isupper() and value not in SENTENCE_STARTERS
        ):
            token_type = NAME
        else:
            token_type = WORD
        flags = token_type | RUNS_ON * (next_char in ("", "-", "/"))
        token = (
            xxhash.xxh3_64_intdigest(value.encode()) >> FLAG_BITS << FLAG_BITS | flags
        )
        yield token.to_bytes(8, "little")
