"""Scalability tests: column pruning, skew handling and idempotent retries."""

import datetime
import re
from collections import Counter

import pytest
from pyspark.sql.functions import concat, expr, lit, spark_partition_id
from starlens.operators import keys, lookups
from starlens.operators.rows import join_null_safe
from starlens.operators.sequences import with_previous_row
from starlens.quality import audits, checks
from starlens.questions import accounts
from starlens.reports import (
    coverage,
    doctors,
    products,
    reps,
    returns,
    territories,
    trends,
    views,
)
from starlens.sources.csv_files import read_csv, write_csv
from starlens.sources.warehouse import StarSchema
from tests.comparing import assert_rows_equal
from tests.snapshots import records

# The fact_sales columns each report should read after column pruning.
REQUIRED_COLUMNS = {
    territories.territory_revenue: "territory_key revenue",
    territories.territory_analysis: "date_key doctor_key territory_key quantity_sold revenue",
    doctors.doctor_insights: "date_key rep_key doctor_key product_key quantity_sold revenue",
    products.product_performance: "doctor_key product_key quantity_sold revenue discount_percent",
    trends.quarterly_trends: "date_key rep_key territory_key quantity_sold revenue marketing_spend",
}

# Simulate a cluster on small data: disable auto-broadcast and lower the skew threshold to 20 KB.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    task_rows = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(task_rows.values()) / task_rows.total()


@pytest.mark.parametrize("report", REQUIRED_COLUMNS)
def test_reports_scan_sales_once_with_column_pruning(spark, sample, report, capsys):
    plan = get_query_plan(report(spark, sample), capsys)
    [columns] = re.findall(
        r"fact_sales.parquet\]\n(?:Pushed.*\n)?ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", columns) == REQUIRED_COLUMNS[report].split()
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_rep_ranking_does_not_rescan_sales(spark, sample, capsys):
    plan = get_query_plan(reps.rep_performance(spark, sample), capsys)
    assert not re.search("fact_sales|Cartesian|NestedLoop|percentile", plan)


@pytest.mark.parametrize("columns", ["*", "rep_name, roi_rank"])
def test_rep_view_scans_sales_once(spark, sample, capsys, columns):
    view_df = views.run_sql(spark, sample, f"SELECT {columns} FROM vw_rep_performance")
    view_df.collect()
    view_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*revenue", final_plan)) == 1


@pytest.mark.parametrize(
    ("columns", "ranks"),
    [("total_revenue", 0), ("roi_rank", 1), ("revenue_rank, roi_rank", 2)],
)
def test_rep_view_computes_only_selected_ranks(spark, sample, capsys, columns, ranks):
    view_df = views.run_sql(spark, sample, f"SELECT {columns} FROM vw_rep_performance")
    assert len(re.findall(r"AS total#", get_query_plan(view_df, capsys))) == ranks


def test_view_totals_avoid_windows_and_distinct_counts(spark, sample, capsys):
    assert not re.search(
        "Window|distinct", get_query_plan(views.register_views(spark, sample), capsys)
    )


@pytest.fixture
def unaided(settings, monkeypatch):
    """Disable broadcast joins and AQE so that only the library's own skew handling applies."""
    settings({**SMALL_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)


def test_coverage_groups_avoid_skew_from_hot_doctor_key(spark, unaided, monkeypatch):
    def fake_connected_components(edges_df):
        assert largest_task_share(edges_df) < 0.15
        return edges_df.toDF("node", "component")

    monkeypatch.setattr(coverage, "connected_components", fake_connected_components)
    sales_df = spark.range(6_000).selectExpr(
        "id AS rep_key", "if(id % 3 = 0, -1, id) AS doctor_key"
    )
    groups_df = coverage.rep_coverage_groups(spark, StarSchema.of(fact_sales=sales_df))
    assert largest_task_share(groups_df) < 0.15


def test_hospital_reach_salts_hot_doctor_keys(spark, sample, unaided, capsys):
    plan = get_query_plan(accounts.hospital_reach(spark, sample), capsys)
    assert re.search(r"Left keys \[2\]: \[doctor_key#\w+, _salt", plan)


@pytest.mark.parametrize(
    "audit", [audits.skipped_sales_audit, checks.check_foreign_keys]
)
def test_audits_avoid_skew_from_missing_ids_and_hot_orphan_key(
    spark, make_snapshot, unaided, audit
):
    feed_rows = [(n, 1, (None, 0, -n)[n % 3], n if n % 3 else 7) for n in range(6_000)]
    snapshot = make_snapshot(
        feed_sales=records("line_id delivery_no sale_id doctor_key", *feed_rows)
    )
    assert largest_task_share(audit(spark, snapshot)) < 0.15


def test_return_matching_avoids_skew_from_single_order(spark, unaided):
    sales_df = spark.range(6_000).selectExpr(
        "id AS sale_id", "1 AS date_key", "1 AS doctor_key", "1 AS product_key"
    )
    star = StarSchema.of(
        fact_sales=sales_df.withColumn("quantity_sold", expr("if(sale_id = 0, 9, -1)")),
        dim_date=spark.sql("SELECT 1 AS date_key, DATE '2024-01-01' AS date"),
    )
    matched_df = returns.return_matching(spark, star, busy_above=100)
    assert largest_task_share(matched_df) < 0.15
    assert_rows_equal(
        matched_df.groupBy("order_sale_id", "over_returned").count(), [(0, True, 5_999)]
    )


def test_null_safe_join_to_group_totals_avoids_skew(spark, settings):
    settings(SMALL_SCALE_CONF)
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 999) AS k"
    )
    assert largest_task_share(join_null_safe(df, df.groupBy("k").count(), ["k"])) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_avoids_skew_without_aqe(
    spark, settings, monkeypatch, how
):
    settings({**SMALL_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 3001 END AS k"
    fact_df = spark.range(30_000).selectExpr(key_expr, "id")
    dim_df = spark.range(2_000).selectExpr("id AS k", "-id AS label")
    joined_df = keys.join_dimensions(fact_df, [dim_df], "id", how)
    assert largest_task_share(joined_df) < 0.1
    assert_rows_equal(joined_df, fact_df.join(dim_df, "k", how).collect())


def test_with_previous_row_avoids_skew_from_hot_key_on_single_day(spark, settings):
    settings(SMALL_SCALE_CONF)
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id % 999) AS k")
    df = df.withColumn("day", lit(datetime.date(2024, 1, 1)))
    assert (
        largest_task_share(with_previous_row(df, "k", "day", "id", busy_above=500))
        < 0.1
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(239, False), (240, True)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, capsys, limit, broadcast
):
    settings(SMALL_SCALE_CONF)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    joined_df = spark.range(100).join(
        lookups.MaterializedLookup(spark.range(10)).hinted, "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == broadcast
    assert joined_df.count() == 10


def test_multiline_csv_is_split_on_record_boundaries(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    df = spark.range(0, 500_001, 1, 1).select(
        concat("id", lit('\n"a",\r\nb')).alias("text")
    )
    write_csv(df, f"{tmp_path}/out")

    csv_df = read_csv(spark, f"{tmp_path}/out")
    assert_rows_equal(
        csv_df.groupBy(spark_partition_id()).count().select("count"), [(500_000,), (1,)]
    )
    assert df.exceptAll(csv_df).isEmpty()
