"""Tests for atomic table writes and SQL access to tables and views."""

import datetime
from types import SimpleNamespace

import pytest
from starlens.plans.rehearsals import (
    create_star_tables,
    create_scratch_warehouse,
    warehouse_initial_load,
)
from starlens.reports import doctors, products, reps, territories, trends
from starlens.reports.views import open_views, publish_views, run_sql
from starlens.schema import SALES, TABLES
from starlens.sources import tables
from starlens.sources.storage import new_scratch_path, get_shared_folder
from starlens.sources.tables import UpsertTable, Table
from starlens.sources.warehouse import Warehouse, open_star_schema
from tests.comparing import assert_rows_equal, sql_rows
from tests.snapshots import records


def make_failing_df(spark):
    """Return a DataFrame with eight partitions, the last of which fails when evaluated."""
    return spark.range(0, 80, 1, 8).selectExpr(
        "if(id = 79, raise_error('lost'), id) AS id"
    )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), "id bigint").create()
    table.append(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        write(table, make_failing_df(spark))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_reader_has_snapshot_isolation_during_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint").create()
    table.append(spark.range(2))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.selectExpr("id + 10 AS id")) == 2
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_append_resolves_columns_by_name_and_is_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), "a int, b int").create()
    reordered_df = spark.range(1).selectExpr("2 AS b", "1 AS a")
    assert [table.append(reordered_df, batch_id) for batch_id in (4, 4, 3)] == [1, 0, 0]
    assert table.append(reordered_df.filter("a > 1")) == 0
    assert table.batches() == [4]
    assert_rows_equal(table.read(), [(1, 2)])


def test_upsert_table_keeps_latest_rows_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    table = UpsertTable(spark, str(tmp_path), "id bigint, seen int", keys=["id"])
    for batch_id, value in [(0, 0), (1, 1), (2, 2), (2, 99), (3, 3)]:
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{value} AS seen"),
            batch_id,
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_create_star_tables_preserves_existing_tables_and_declares_constraints(
    spark, awkward
):
    metadata = {
        row[:2]: tuple(row[2:]) for row in create_star_tables(spark, awkward).collect()
    }
    assert set(metadata) == {
        (spec.name, name) for spec in TABLES for name in spec.columns
    }
    assert metadata["dim_territory", "state"] == (4, "string", 5, False, None, 17)
    assert metadata["dim_date", "date"] == (2, "date", None, True, None, 0)
    assert metadata["fact_sales", "rep_key"] == (
        3,
        "bigint",
        None,
        False,
        "dim_sales_rep",
        0,
    )
    assert metadata["fact_sales", "revenue"] == (
        8,
        "decimal(12,2)",
        None,
        False,
        None,
        0,
    )


def test_create_tables_rejects_tables_registered_by_another_warehouse(spark, tmp_path):
    existing_warehouse = create_scratch_warehouse(spark).create_tables()
    with pytest.raises(ValueError, match="not this warehouse's table"):
        Warehouse(spark, str(tmp_path), existing_warehouse.database).create_tables()


def test_catalog_tables_and_views_reflect_every_write(spark, awkward):
    star = open_star_schema(spark, awkward)
    warehouse = create_scratch_warehouse(spark).create_tables()
    warehouse.copy_from(star, TABLES[:-1])
    publish_views(spark, warehouse.location)
    sales_table = warehouse.table(SALES)

    def get_counts():
        table_count = spark.table(f"{warehouse.database}.fact_sales").count()
        view_count = spark.sql(
            "SELECT sum(prescription_count) FROM vw_doctor_insights"
        ).first()[0]
        return table_count, view_count

    two_sales_df = star.sales.filter("doctor_key = 0").limit(2)
    assert get_counts() == (0, 0)
    for expected in (2, 4):
        sales_table.append(two_sales_df)
        assert get_counts() == (expected, expected)
    sales_table.rewrite([], two_sales_df)
    assert get_counts() == (6, 6)
    sales_table.replace(two_sales_df)
    assert get_counts() == (2, 2)

    publish_views(spark, warehouse)
    catalog_view_df = spark.newSession().table(
        f"{warehouse.database}.vw_doctor_insights"
    )
    assert_rows_equal(catalog_view_df.selectExpr("sum(prescription_count)"), [(2,)])


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_each_view_matches_its_report(spark, request, folder):
    source = request.getfixturevalue(folder)
    open_views(spark, source, doctors.YEAR_END_CLOSE)
    for report in (
        reps.rep_performance,
        territories.territory_analysis,
        doctors.doctor_insights,
        products.product_performance,
        trends.quarterly_trends,
    ):
        view_df = spark.table(f"vw_{report.__name__}")
        expected_df = report(spark, source)
        assert view_df.dtypes == expected_df.dtypes
        assert_rows_equal(view_df, expected_df.collect())


def test_rep_view_ranks_nulls_first_and_keeps_ties_and_duplicate_reps(
    spark, make_snapshot
):
    sales_rows = [
        (1, 10, 5),
        (2, 10, 0),
        (3, None, 1),
        (4, -4, 2),
        (None, 99, 1),
        (9, 99, 1),
    ]
    snapshot = make_snapshot(
        dim_sales_rep=records("rep_key", (1,), (2,), (3,), (4,), (4,), (5,), (None,)),
        fact_sales=records("rep_key revenue marketing_spend", *sales_rows),
    )
    ranks_sql = "SELECT rep_key, revenue_rank, roi_rank FROM vw_rep_performance"
    totals_sql = "SELECT count(*), sum(total_revenue) FROM vw_rep_performance"
    assert_rows_equal(
        run_sql(spark, snapshot, ranks_sql),
        [(1, 2, 3), (2, 2, 1), (3, 1, 1), (4, 4, 4), (4, 4, 4)],
    )
    assert_rows_equal(run_sql(spark, snapshot, totals_sql), [(5, 12.0)])


def test_run_sql_can_join_views_and_tables(spark, awkward):
    query = "SELECT count(*) FROM dim_sales_rep ANTI JOIN vw_rep_performance USING (rep_key)"
    reference_query = (
        "SELECT count(*) FROM dim_sales_rep ANTI JOIN fact_sales USING (rep_key)"
    )
    assert_rows_equal(
        run_sql(spark, awkward, query), sql_rows(awkward, reference_query)
    )
