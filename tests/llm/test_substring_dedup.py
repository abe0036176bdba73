"""Compare suffix arrays with a naive sort, and removed spans with a brute-force window index."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starlens.llm import anchors, substring_dedup
from starlens.llm.batches import buffers
from starlens.llm.queries import repeated_bytes
from starlens.llm.substring_dedup import remove_repeats
from starlens.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
)


def reference_substring_dedup(rows, length: int) -> dict:
    encoded = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(
        (row[0], row[2]) for row in encoded if row[0] is not None
    ):
        for start in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[start : start + length], doc_id)
    results = {}
    for doc_id, text, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduped
    return results


def assert_matches_reference(spark, rows, length: int = 50, **options) -> None:
    actual = collect_and_check_columns(
        remove_repeats(documents(spark, rows), length, **options)
    )
    expected = reference_substring_dedup(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id, row.text
        ]


def test_suffix_array_and_lcp_match_naive_sort():
    rng = random.Random(0)
    texts = [b"", b"a", b"\0" * 40, b"mississippi", b"ab" * 70, b"\xff\0" * 9]
    for alphabet_size in (2, 3, 256):
        texts += [
            bytes(rng.choices(range(alphabet_size), k=size)) for size in range(2, 150)
        ]
    for text in [*texts, generate_text(0, 300).encode()]:
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        suffixes = [text[start:] for start in suffix_array]
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert (
            build_permuted_lcp(data, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def test_suffix_array_handles_large_reduced_alphabet():
    random_bytes = random.Random(0).randbytes(120_000)
    text = random_bytes + random_bytes[:500]
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert suffix_array == sorted(
        range(len(text)), key=lambda start: text[start : start + 501]
    )


@pytest.mark.parametrize("length", [1, 6, 9, 50])
def test_each_window_has_one_deterministic_anchor(monkeypatch, length):
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 97)
    texts = [
        "",
        generate_text(1),
        "ab",
        "",
        generate_text(2, 20) + generate_text(1),
        "a" * 200,
        "x" * length,
        generate_text(1)[7:],
    ]
    data, offsets = buffers(pa.array(texts))
    windows, anchor_by_window = [], {}
    for runs in anchors.find_anchor_runs(data, offsets, length):
        for text_index, run_start, run_length, anchor in zip(*runs):
            for start in range(run_start, run_start + run_length):
                windows.append((text_index, start - offsets[text_index]))
                window = data[start : start + length].tobytes()
                assert anchor_by_window.setdefault(window, anchor) == anchor
    sizes = np.diff(offsets)
    assert windows == [
        (n, pos) for n, size in enumerate(sizes) for pos in range(size - length + 1)
    ]


def test_dedup_handles_exact_copies_shared_passages_and_edge_cases(
    spark, no_broadcasts
):
    unique_text = "".join(f"{n:03}," for n in range(100))
    boilerplate = generate_text(3, 30)
    rows = [
        (1, unique_text),
        (
            2,
            f"<{unique_text[:49]}>{unique_text[100:150]}|{unique_text[200:260]}{unique_text[300:360]}",
        ),
        (3, generate_text(4) + generate_text(4)),
        (4, unique_text),
        (5, "é" * 60),
        (6, "a" + "é" * 24 + "è" + "é" * 30 + "è"),
        (7, "short"),
        (8, "short"),
        (9, generate_text(9009)[:300]),
        *[
            (n, generate_text(n, 10) + boilerplate + generate_text(-n - 10**6, 10))
            for n in range(100, 400)
        ],
        *EDGE_CASE_ROWS,
    ]
    random.Random(0).shuffle(rows)
    assert_matches_reference(spark, rows, shard_bytes=4_000)


def test_dedup_handles_binary_alphabet(spark):
    rng = random.Random(1)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randint(0, 300)))) for n in range(80)
    ]
    assert_matches_reference(spark, rows, length=14)


def test_dedup_handles_long_near_duplicates_with_multiple_sources(spark):
    text_a = generate_text(20, 3000)
    text_b = generate_text(21, 3000)
    edited = text_a.replace(" the ", " one ", 40)
    rows = [
        (5, text_a),
        (3, text_b),
        (7, edited[5:] + text_b[777:9000]),
        (8, edited),
        (1, ""),
    ]
    assert_matches_reference(
        spark, [*rows, (4, text_a[6000:6100]), (9, "a" * 9000), (10, "a" * 5000)]
    )


def test_dedup_handles_periodic_text_of_any_length_and_phase(spark):
    def make_periodic_text(n: int) -> str:
        return ("to and fro " * 400)[n % 11 : 40 + 37 * n]

    rows = [
        (
            n,
            f"{generate_text(n, 10)}{make_periodic_text(n)}{n}{make_periodic_text(90 - n)}",
        )
        for n in range(90)
    ]
    assert_matches_reference(spark, rows, shard_bytes=4_000)


def test_each_additional_duplicate_adds_one_span(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})

    def count_spans(num_copies: int) -> int:
        docs_df = documents(
            spark, [(n, generate_text(1, 60)) for n in range(num_copies)], 1
        )
        return substring_dedup._find_duplicate_spans(docs_df, 50, 4_000).count()

    assert count_spans(600) - count_spans(300) == 300


def test_text_column_is_shuffled_once(spark, small_sample, no_broadcasts, capsys):
    result_df = repeated_bytes(spark, small_sample)
    result_df.collect()
    result_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", executed_plan)
