"""End-to-end pipeline test on injected cases, and schema checks for every query on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starlens.llm import queries
from starlens.llm.sentence_pieces import SentencePieceTokenizer
from starlens.session import map_concurrently
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    generate_text,
)

LEADING_COLUMNS = {
    queries.pseudonymised_documents: "doc_id:bigint,text:string,n_entities:int",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,item_ids:array<bigint>",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.document_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.shard_manifest: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    corpus_pipeline.run: "doc_id:bigint,lang:string,n_chars:bigint",
}


def write_tables(data_dir, docs=(), labels=(), items=()) -> str:
    long_type, string_type = pa.int64(), pa.string()
    doc_columns = {
        "doc_id": long_type,
        "text": string_type,
        "lang": string_type,
        "n_chars": long_type,
    }
    tables = {
        "documents": (
            doc_columns | dict.fromkeys(CONFLICTING_COLUMNS, string_type),
            [(*row, None, None, *CONFLICTING_COLUMNS) for row in docs],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, items),
        "pages": ({"page_id": long_type, "url": string_type, "html": string_type}, ()),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The email address and low-quality documents are synthetic.
    email = "jo.doe@mail.example.com"
    clean_docs = {n: generate_text(n, 100 + 10 * n) for n in range(60)}
    low_quality_docs = {
        n: generate_text(n).upper().replace(" ", "!!! ") for n in range(60, 90)
    }
    injected_docs = {
        100: clean_docs[1],
        101: clean_docs[59] + " one",
        102: f"{generate_text(102)} {generate_text(500, 30)} {generate_text(103)}",
        103: f"{generate_text(104, 400)} {email} {generate_text(105, 400)}",
    }
    labels = [(n, int(n in clean_docs)) for n in range(85)]
    rows = [
        *(clean_docs | low_quality_docs | injected_docs).items(),
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[5:],
    ]
    data_dir = write_tables(tmp_path, rows, labels, [(1, generate_text(500, 30))])

    encoded_df = corpus_pipeline.run(spark, data_dir)
    output_rows = collect_and_check_columns(
        encoded_df.withColumn("text", SentencePieceTokenizer(spark).decode("token_ids"))
    )
    expected_ids = [*clean_docs, 103, 9006, 9007, 9008, 9008, None, -(2**63)]
    assert sorted((row.doc_id for row in output_rows), key=str) == sorted(
        expected_ids, key=str
    )
    assert all(
        row.n_chars == len(row.text) and row.parity and row.round_trip
        for row in output_rows
    )
    texts = {row.doc_id: row.text for row in output_rows}
    assert all(texts[doc_id] == text for doc_id, text in clean_docs.items())
    changed_words = [
        pair
        for pair in zip(injected_docs[103].split(), texts[103].split())
        if pair[0] != pair[1]
    ]
    assert [(old, "@" in new) for old, new in changed_words] == [(email, True)]


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def assert_empty_result(query) -> None:
        result_df = query(spark, data_dir)
        assert result_df.schema.simpleString().startswith(
            f"struct<{LEADING_COLUMNS[query]}"
        )
        assert result_df.collect() == []

    map_concurrently(spark, assert_empty_result, LEADING_COLUMNS)
