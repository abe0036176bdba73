"""Test that shards are balanced, contiguous and deterministic for any keys and record sizes."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starlens.llm import sharding
from starlens.llm.sharding import assign_shards, content_key, record_size, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    documents,
    generate_text,
)


def assert_contiguous_positions(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def collect_balanced_shards(df, num_shards: int = 10) -> list:
    """Assign shards, assert each is within 3% of the mean size, and return the sorted rows."""
    rows = assign_shards(df, num_shards, col("key"), col("size")).collect()
    assert_contiguous_positions(rows)
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(num_shards))
    assert all(
        abs(size * num_shards / sizes.total() - 1) < 0.03 for size in sizes.values()
    ), sizes
    return sorted(rows, key=lambda row: (row.shard, row.slot))


@pytest.mark.parametrize("cuts_per_pass", [sharding.CUTS_PER_PASS, 16])
def test_shards_are_key_ranges_balanced_by_bytes(spark, monkeypatch, cuts_per_pass):
    monkeypatch.setattr(sharding, "CUTS_PER_PASS", cuts_per_pass)
    df = spark.range(20_000).selectExpr(
        "id doc_id", "lpad(id, 5, '0') key", "1 + id div 100 size"
    )
    assert [row.doc_id for row in collect_balanced_shards(df)] == list(range(20_000))


def test_splits_only_hot_keys_larger_than_a_shard(spark):
    key_expr = "if(id % 3 = 0, 'hot', md5(string(if(id % 9 = 1, id % 4, id))))"
    df = spark.range(18_000).selectExpr(
        "id AS doc_id", f"{key_expr} AS key", "20 + id % 70 AS size"
    )
    rows = collect_balanced_shards(df)
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, count in shards_per_key.items() if count > 1] == ["hot"]
    assert collect_balanced_shards(df.repartition(5)) == rows


def test_splits_identical_rows_across_shards(spark):
    assert (
        len(
            collect_balanced_shards(
                spark.range(5000).selectExpr("7 doc_id", "'k' key", "9 size"), 4
            )
        )
        == 5000
    )


def test_assigns_shard_and_slot_to_every_edge_case_row(spark, capsys):
    text = col("text")
    assigned_df = assign_shards(
        documents(spark, EDGE_CASE_ROWS), 40, content_key(text), record_size(text)
    )
    rows = collect_and_check_columns(assigned_df)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.shard < 40 for row in rows)
    assert_contiguous_positions(rows)
    assigned_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_write_shards_writes_all_documents_in_slot_order(spark, tmp_path):
    rows = [(n, generate_text(n, 30)) for n in range(60)]
    write_shards(documents(spark, rows), 3, str(tmp_path / "shards"))
    written_rows = []
    for shard in range(3):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        shard_rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert shard_rows and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(written_rows) == rows
