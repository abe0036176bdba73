"""SentencePiece encoding and decoding, backed by the `tokenizers` library.

Pieces do not span word boundaries, so each batch is split into words and only those missing from
the worker's cache go to the multithreaded encoder. Caching also makes it cheap enough to validate
every encoding against the `sentencepiece` library.
"""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import normalizers

from starlens.llm.batches import (
    WordCache,
    buffers,
    from_buffers,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from starlens.llm.frames import sanitize_text, with_struct_fields
from starlens.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    disable_normalizer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BATCH_SIZE = 4096


class SentencePieceTokenizer:
    """Tokenizer that broadcasts a SentencePiece model and loads it once per Python worker.

    `model_path` may be on any file system that Spark can read. It defaults to `DEFAULT_MODEL` in
    the local directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | None = None, threads: int = 2
    ):
        if model_path is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
            ) as file:
                serialized = file.read()
        else:
            serialized = bytes(
                spark.read.format("binaryFile").load(model_path).first().content
            )
        self.model = PieceModel.parse(serialized)
        # Workers reuse broadcast values across tasks, so the codec cached in this dict is reused too.
        self._shared = spark.sparkContext.broadcast(
            {"model": serialized, "threads": threads}
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize `text` without truncation or BOS/EOS tokens, adding `token_ids` and `n_tokens`.

        `parity` is true if the `sentencepiece` library produces the same normalised text and the
        same ids for every word. `round_trip` is true if the ids decode to the original text, which
        a literal "▁" or a normalising model prevents. Null text is treated as empty and has no
        ids. Duplicate rows get the same encoding, other columns pass through, and empty input
        gives empty output.
        """
        broadcast = self._shared
        encoded = map_texts(
            lambda texts: _get_codec(broadcast.value).encode(texts),
            sanitize_text(),
            "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean",
        )
        return with_struct_fields(docs, encoded)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids to text, returning null for a null array.

        Control ids decode to an empty string. Null ids, out-of-vocabulary ids and invalid
        sequences of byte pieces decode to U+FFFD.
        """
        broadcast = self._shared

        def decode(ids: pa.Array) -> pa.Array:
            decoded = _get_codec(broadcast.value).decode(ids).cast(pa.binary())
            return pc.if_else(ids.is_valid(), decoded, None)

        return make_valid_utf8(arrow_udf(decode, "binary")(token_ids).cast("string"))


class PieceCodec:
    """In-process SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._model = model = PieceModel.parse(serialized)
        self._cleaning = model.cleaning_steps()
        self._by_words = model.keeps_words_apart
        self._words = WordCache(self._encode_words)

        # Decode table layout: the vocabulary, U+FFFD for invalid ids, then start-of-text variants.
        surfaces = [*model.surfaces(), "�".encode()]
        drops_marker = model.adds_prefix or model.squeezes_spaces
        strip_marker = [
            drops_marker and piece.text.startswith(WORD_BOUNDARY_MARKER)
            for piece in model.pieces
        ]
        start_surfaces = [
            surface[skip:] for surface, skip in zip(surfaces, [*strip_marker, False])
        ]
        self._surfaces = pa.array(surfaces + start_surfaces, pa.large_binary())
        leading_surfaces = start_surfaces if model.squeezes_spaces else surfaces
        self._is_silent = np.array([not surface for surface in leading_surfaces])

    def encode(self, texts: pa.Array) -> pa.StructArray:
        normalized, parity = self._cleaned(texts)
        words, text_word_offsets = self._split(normalized)
        dict_words = words.dictionary_encode()
        results = self._words(dict_words.dictionary)
        id_bytes, word_offsets = buffers(
            pc.binary_slice(results, 1, 1 << 40).take(dict_words.indices)
        )
        token_offsets = word_offsets[text_word_offsets] // 4
        ids = pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), id_bytes.view(np.int32)
        )

        result_bytes, result_offsets = buffers(results)
        cumulative_mismatches = sizes_to_offsets(
            result_bytes[result_offsets[:-1]][dict_words.indices.to_numpy()] == 0
        )
        return struct_array(
            token_ids=ids,
            n_tokens=np.diff(token_offsets),
            parity=parity & (np.diff(cumulative_mismatches[text_word_offsets]) == 0),
            round_trip=pc.equal(self.decode(ids), texts.cast(pa.large_binary())),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        invalid_id = len(self._model.pieces)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > invalid_id), invalid_id, ids)
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        non_empty = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        prefix_ends = np.minimum(
            non_empty[np.searchsorted(non_empty, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += invalid_id + 1
        data, piece_offsets = buffers(self._surfaces.take(ids))
        return from_buffers(data, piece_offsets[offsets])

    @cached_property
    def _segmenter(self):
        return self._model.segmenter()

    @cached_property
    def _word_reference(self):
        return sentencepiece.SentencePieceProcessor(
            model_proto=disable_normalizer(self._serialized)
        )

    @cached_property
    def _text_reference(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    def _cleaned(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised texts, with any prefix space, and whether both libraries agree."""
        normalized = texts.cast(pa.string())
        parity = np.ones(len(texts), bool)
        if self._cleaning:
            normalize = normalizers.Sequence(self._cleaning).normalize_str
            normalized = pa.array(
                [normalize(text) for text in texts.to_pylist()], pa.string()
            )
        if self._model.adds_prefix:
            prefixed = pc.binary_join_element_wise("", normalized, " ")
            normalized = pc.if_else(pc.equal(normalized, ""), normalized, prefixed)
        if self._cleaning:
            expected = pa.array(
                self._text_reference.normalize(texts.to_pylist()), pa.string()
            )
            actual = pc.replace_substring(normalized, " ", WORD_BOUNDARY_MARKER)
            parity = pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        return normalized, parity

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and each text's offset into them."""
        data, offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            space = ord(" ")
            marker_last_byte = WORD_BOUNDARY_MARKER.encode()[-1]
            is_boundary[1:-1] = (
                (data[1:] == space)
                & (data[:-1] != space)
                & (data[:-1] != marker_last_byte)
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word as a flag byte (1 if both libraries agree) followed by its token ids."""
        results = []
        for batch in map(list, batched(words, WORD_BATCH_SIZE)):
            encodings = self._segmenter.encode_batch_fast(
                batch, add_special_tokens=False
            )
            references = self._word_reference.encode(batch, num_threads=1)
            for encoding, expected in zip(encodings, references):
                ids = encoding.ids
                results.append((b"\1" if ids == expected else b"\0") + array("i", ids))
        return results


def _get_codec(worker_state: dict) -> PieceCodec:
    if "codec" not in worker_state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        os.environ.setdefault("RAYON_NUM_THREADS", str(worker_state["threads"]))
        worker_state["codec"] = PieceCodec(worker_state["model"])
    return worker_state["codec"]
