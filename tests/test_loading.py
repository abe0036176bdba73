"""Tests for each load type, using hand-computed expected results. Invalid records are synthetic."""

import datetime
import itertools
from pathlib import Path

import pytest

from starlens.loading.calendar import build_calendar
from starlens.loading.history import doctor_dimension_history
from starlens.plans.scheduled import load_and_report
from starlens.schema import DOCTORS, SALES
from starlens.session import create_local_df
from starlens.sources.csv_files import CsvRules, read_delivery_file
from starlens.sources.tables import Table
from starlens.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.deliveries import DIMENSION_CSVS, make_sales_csv, write_delivery
from tests.snapshots import records

EXISTING_SALES = [(1, 10), (5, 50)]


def sales_lines(spark, *lines, delivery_no=1):
    """Build a sales feed DataFrame from (sale_id, revenue, date_key) tuples.

    Rows get sequential line IDs and all belong to territory 1.
    """
    return create_local_df(
        spark,
        [(line_id, delivery_no, *line, 1) for line_id, line in enumerate(lines)],
        "line_id bigint, delivery_no int, sale_id bigint, revenue string, date_key bigint, "
        "territory_key bigint",
    )


def test_only_splittable_tables_are_read_into_multiple_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    delivery_dir = write_delivery(
        tmp_path / "files",
        fact_sales=make_sales_csv(*((n, 1) for n in range(300))),
        dim_doctor="doctor_key,doctor_name\n"
        + "".join(f'{n},"two\nlines"\n' for n in range(300)),
    )
    parse_options = CsvRules(splittable_tables=[SALES.name])
    for spec in (SALES, DOCTORS):
        df = read_delivery_file(
            spark, f"{delivery_dir}/{spec.name}.csv", spec, parse_options
        )
        rows = df.selectExpr("spark_partition_id()", *spec.columns[:2]).collect()
        assert (len(rows), len({row[0] for row in rows}) > 1) == (300, spec is SALES)


def test_redelivered_empty_string_does_not_create_new_version(spark, make_snapshot):
    snapshot = make_snapshot(
        dim_doctor=records("doctor_key city", (1, "")),
        feed_doctor=records(
            "line_id delivery_no doctor_key city", (1, 1, 1, ""), (2, 2, 1, "Ulm")
        ),
    )
    history_df = doctor_dimension_history(spark, snapshot).select(
        "city", "valid_from", "valid_until"
    )
    assert_rows_equal(history_df, [("", None, 2), ("Ulm", 2, None)])


def test_scheduled_job_overwrites_reports(spark, tmp_path):
    inbox = tmp_path / "inbox"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_delivery(
        inbox / "delivery_no=9", **DIMENSION_CSVS, fact_sales=make_sales_csv((1, 10))
    )
    load_and_report(spark, str(inbox), warehouse, f"{tmp_path}/reports")
    write_delivery(inbox / "delivery_no=10", fact_sales=make_sales_csv((2, 5)))
    run = load_and_report(spark, str(inbox), warehouse, f"{tmp_path}/reports")

    assert list(run.loads) == [10]
    assert_rows_equal(
        spark.read.parquet(f"{run.reports_folder}/rep_revenue_bars"), [(1, "Ann", 15.0)]
    )
    heatmap_df = spark.read.parquet(f"{run.reports_folder}/territory_heatmap_wide")
    assert_rows_equal(heatmap_df, [("Cove", 15.0)])
    assert_rows_equal(
        spark.sql("SELECT quarterly_revenue FROM vw_quarterly_trends"), [(15.0,)]
    )
    assert "Salve" in Path(run.reports_folder, "findings.txt").read_text()


def test_build_calendar_for_two_year_range(spark):
    start = datetime.date(2023, 1, 1)
    end = datetime.date(2024, 12, 31)
    calendar_df = build_calendar(spark, start, end)
    assert (calendar_df.count(), calendar_df.filter("is_weekend").count()) == (731, 209)
    leap_day = (425, datetime.date(2024, 2, 29), 29, 2, 1, 2024, 3, "February", False)
    assert_rows_equal(calendar_df.filter("date_key = 425"), [leap_day])
    assert build_calendar(spark, end, start).count() == 0
