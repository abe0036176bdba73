"""Arrow and NumPy helpers for the work inside a task, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets that delimit them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `buffers`, as binary values and without a copy."""
    parts = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours starts, and how long it is."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to at most `limit`, or that are one item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a few megabytes of `text`, or with one longer text."""
    for batch in batches:
        for part in slice_texts(batch["text"]):
            yield batch[part]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows with small batches joined until they hold `size` bytes."""
    waiting, filled = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        filled += batch.nbytes
        if filled >= size:
            full = pa.concat_batches(waiting)
            waiting = []
            filled = 0
            yield full
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, which are sorted by an integer `key`, with no key divided between batches."""
    rest = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*rest, batch])
        keys = batch[key].to_numpy()
        last = int(keys.searchsorted(keys[-1]))
        yield batch[:last]
        rest = [batch[last:]]
    yield from rest


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result: str
) -> Column:
    """A column computed by `function` from a few megabytes of texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_texts(texts):
                yield function(texts[part])

    return arrow_udf(apply, result)(text)


def struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


class TokenizedWords:
    """The words of some texts, split at ASCII white space and numbered by their spelling."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        flat = split.flatten()
        is_word = pc.greater(pc.binary_length(flat), 0)
        coded = flat.filter(is_word).dictionary_encode()
        self.spellings = coded.dictionary
        self.codes = coded.indices.to_numpy()
        self.text_no = pc.list_parent_indices(split).filter(is_word).to_numpy()
        self.counts = np.bincount(self.text_no, minlength=len(texts))


class WordCache:
    """Remembers the bytes that `translate` made of each word, since most words keep coming back."""

    def __init__(
        self, translate: Callable[[list[str]], list[bytes]], limit: int = 32 << 20
    ):
        self._translate = translate
        self._limit = limit
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        # Frequent words tend to be met first, so it is the later half that is forgotten.
        while (
            len(self._words) and self._words.nbytes + self._results.nbytes > self._limit
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        words = distinct_words.cast(pa.large_string())
        places = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(places >= 0)
        rows = np.full(len(words), -1)
        rows[places[known]] = known

        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(new))
        results = self._translate(new.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new])
        self._results = pa.concat_arrays(
            [self._results, pa.array(results, pa.large_binary())]
        )
        pa.default_memory_pool().release_unused()
        return self._results.take(rows)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each `width` consecutive symbols, which must be well-mixed already."""
    count = max(len(symbols) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for step in range(width):
        hashes += symbols[step : step + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Integers with their bits scattered, one to one (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
