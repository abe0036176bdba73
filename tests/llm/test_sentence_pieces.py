"""Compare the rebuilt tokenizer with the sentencepiece library on full texts."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from starlens.llm.batches import WordCache
from starlens.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from starlens.llm.queries import document_tokens, read_table
from starlens.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    SentencePieceTokenizer,
)
from starlens.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_and_check_columns, documents

FRAGMENTS = [
    *"ab \n\té▁😀7",
    "  ",
    " " * 13,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
    "漢",
    "...",
    "ab",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def generate_random_texts(fragments=FRAGMENTS) -> list[str]:
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    return texts + [
        f"{' ' * n}{suffix}" for n in range(70) for suffix in ("", "x", "\n")
    ]


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized unigram model that collapses extra whitespace (the default behavior)."""
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    subwords = ["▁the", "ing", "ab", "▁a", "ba", "th", *"▁abtheing.<>s0x41uk"]
    pieces += [(text, -2 - n**0.5, NORMAL) for n, text in enumerate(subwords)]
    entries = [
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    ]
    return b"".join(entries) + field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))


@pytest.mark.parametrize("variant", ["bpe", "unigram", "unigram without bytes"])
def test_tokenizer_and_codec_match_sentencepiece(model_file, variant):
    byte_fallback = variant == "unigram"
    serialized = (
        model_file.read_bytes()
        if variant == "bpe"
        else build_unigram_model(byte_fallback)
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    texts = generate_random_texts()
    expected = processor.encode(texts)
    tokenizer = PieceModel.parse(serialized).tokenizer()
    assert [encoding.ids for encoding in tokenizer.encode_batch(texts)] == expected

    codec = PieceCodec(serialized)
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("token_ids").to_pylist() == expected
    assert all(encoded.field("parity").to_pylist())
    decoded = [
        text.decode() for text in codec.decode(encoded.field("token_ids")).to_pylist()
    ]
    assert decoded == [processor.decode(ids) for ids in expected]


def test_parity_flag_reports_mismatch_between_libraries(model_file, monkeypatch):
    mismatched_segmenter = PieceModel.parse(build_unigram_model(True)).segmenter()
    monkeypatch.setattr(PieceModel, "segmenter", lambda _: mismatched_segmenter)
    encoded = PieceCodec(model_file.read_bytes()).encode(pa.array(["the thing", ""]))
    assert encoded.field("parity").to_pylist() == [False, True]


def test_edge_case_rows_round_trip(spark, model_file, library):
    tokenizer = SentencePieceTokenizer(spark, str(model_file))
    encoded_df = tokenizer.encode(documents(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]))
    rows = collect_and_check_columns(
        encoded_df.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row.token_ids == library.encode(row.text or "") and row.parity
        assert row.n_tokens == len(row.token_ids)
        assert row.round_trip == (row.decoded == (row.text or "")) == (row.doc_id != 1)


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [utf8_lead_byte_id],
        [0],
    ]
    df = create_local_df(
        spark, [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        row[0]
        for row in df.select(SentencePieceTokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [None, "", "hello", "hello���", "�", " ⁇ "]


def test_sample_document_tokens_match_sentencepiece(spark, small_sample, library):
    texts = dict(
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    tokens_df = document_tokens(spark, small_sample).select("doc_id", "token_ids")
    assert dict(tokens_df.collect()) == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("content", [b"", b"{not a model}", b"\x0a\xff"])
def test_parse_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(
        lambda words: [word.upper().encode() for word in words], limit=200
    )
    for start in range(0, 60, 7):
        words = [f"w{n}" for n in (0, *range(start + 1, start + 12))]
        assert cache(pa.array(words)).to_pylist() == [
            word.upper().encode() for word in words
        ]
