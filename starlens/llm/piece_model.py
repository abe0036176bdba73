"""Parse a SentencePiece model file and convert it for the `tokenizers` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

WORD_BOUNDARY_MARKER = "▁"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The fields of a SentencePiece model needed for encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse the protobuf by field number. Missing fields take their declared defaults."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, value in _iter_protobuf_fields(serialized):
            if field_number == 1:
                piece_fields = dict(_iter_protobuf_fields(value))
                [score] = struct.unpack("<f", piece_fields.get(2, bytes(4)))
                pieces.append(
                    Piece(piece_fields[1].decode(), score, piece_fields.get(3, NORMAL))
                )
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _iter_protobuf_fields(value)
                )
        marks_word_starts = not trainer_spec.get(24) and normalizer_spec.get(5, True)
        if (
            not pieces
            or trainer_spec.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or not marks_word_starts
        ):
            raise ValueError(
                "expected a unigram or BPE model that marks the starts of words"
            )
        return cls(
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece spans a word and the whitespace that follows it."""
        return not any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece.text)
            for piece in self.pieces
        )

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the normalizers applied before spaces are replaced with word boundary markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" +"), " "))
            steps.append(
                normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), "")
            )
        return steps

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized and prefixed."""
        segmenter = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        segmenter.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, "never", split=False
        )
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        segmenter.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined_tokens]
        )
        return segmenter

    def tokenizer(self) -> Tokenizer:
        """Build the full tokenizer pipeline, for use outside Spark or for saving as JSON."""
        tokenizer = self.segmenter()
        prefix_steps = (
            [normalizers.Prepend(WORD_BOUNDARY_MARKER)] if self.adds_prefix else []
        )
        tokenizer.normalizer = normalizers.Sequence(
            [*self.cleaning_steps(), *prefix_steps]
        )
        decoder_steps = [
            decoders.Replace(WORD_BOUNDARY_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", len(prefix_steps), 0)]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token id."""
        special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == BYTE
                else special_surfaces.get(
                    piece.kind, piece.text.replace(WORD_BOUNDARY_MARKER, " ")
                ).encode()
            )
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model, penalizing special pieces such as <s> so text does not match them."""
        penalty_score = 16 * min(piece.score for piece in self.pieces) - 160
        matchable_kinds = (NORMAL, USER_DEFINED)
        vocab = [
            (text, score if kind in matchable_kinds else penalty_score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges from the vocabulary since the file lists none.

        Any two pieces that concatenate to another piece merge, ranked by that piece's score. Ties
        merge from the left, which is reproduced by ranking the longer left piece first.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def disable_normalizer(serialized: bytes) -> bytes:
    """Return the model with normalization disabled, for already normalized and prefixed text.

    Later protobuf fields override earlier ones, so appended fields are enough to turn off the
    character map, the dummy prefix and whitespace collapsing.
    """
    normalizer_overrides = bytes([2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])
    return serialized + bytes([3 << 3 | 2, 6]) + normalizer_overrides


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        wire_type = tag & 7
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if wire_type == 2:
                size, position = _read_varint(message, position)
            if size is None or position + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for offset, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << (7 * offset)
        if byte < 0x80:
            return value, position + offset + 1
    raise ValueError("not a SentencePiece model")
