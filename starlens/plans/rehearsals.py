"""Dry runs that show what each load strategy would do with the pending deliveries.

A dry run takes a snapshot folder containing the warehouse tables and the archived feeds. It runs
the production job against a copy of the warehouse, a `Sandbox`, and reports on the resulting state.
The snapshot is never modified.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starlens.loading.deliveries import load_delivery, load_inbox
from starlens.loading.lenient import Quarantine, append_new, load_valid_sales
from starlens.loading.merging import merge_latest, read_with_actions
from starlens.loading.strict import prepare_members, prepare_sales
from starlens.loading.summary import QuarterlySummary
from starlens.plans.publishing import export_star
from starlens.plans.scheduled import load_and_report
from starlens.quality.checks import infer_delivered_types
from starlens.quality.conforming import read_typed
from starlens.quality.constraints import validate_dimension_rows, validate_sales
from starlens.questions.housekeeping import table_sizes
from starlens.reports.doctors import YEAR_END_CLOSE
from starlens.reports.reps import rep_standings
from starlens.reports.views import open_views, publish_views, compute_view_totals
from starlens.schema import DOCTORS, SALES, TERRITORIES, Field, TableSpec
from starlens.session import (
    map_concurrently,
    create_isolated_session,
    create_local_df,
    run_concurrently,
)
from starlens.sources.csv_files import CsvRules, write_csv
from starlens.sources.feeds import (
    delivered_columns,
    iter_deliveries,
    read_feed,
    restore_deliveries,
)
from starlens.sources.sandbox import Sandbox
from starlens.sources.storage import materialize, new_scratch_path
from starlens.sources.warehouse import Warehouse, open_star_schema

_LOAD_COUNTS_SCHEMA = "status string, rows_read bigint, rows_inserted bigint"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space with a unique database name."""
    location = new_scratch_path(spark, "warehouse")
    return Warehouse(spark, location, database=location.rpartition("/")[2])


def create_star_tables(
    spark: SparkSession,
    snapshot: str,
    tables_to_copy: tuple[TableSpec, ...] = (TERRITORIES,),
) -> DataFrame:
    """Create a warehouse seeded with `tables_to_copy` and describe all its columns.

    Table creation runs twice to simulate a retried deployment; the second run is a no-op.
    """
    warehouse = create_scratch_warehouse(spark)
    warehouse.copy_from(snapshot, tables_to_copy)
    return warehouse.create_tables().create_tables().describe()


def warehouse_initial_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the warehouse from its own CSV export, with full validation.

    Returns one row per table, with its load result and control totals from the written table.
    """
    export_path = export_star(
        spark, snapshot, new_scratch_path(spark, "export"), delivered_columns
    )
    warehouse = create_scratch_warehouse(spark)
    # Exported sales are entirely numeric, so no field contains a line break.
    results = load_delivery(
        spark, export_path, warehouse, rules=CsvRules(splittable_tables=[SALES.name])
    )
    results_df = create_local_df(
        spark,
        (
            (
                result.table_name,
                load_order,
                result.status,
                result.rows_read,
                result.rows_inserted,
            )
            for load_order, result in enumerate(results, start=1)
        ),
        f"table_name string, load_order int, {_LOAD_COUNTS_SCHEMA}",
    )
    totals = warehouse.control_totals().drop("row_count", "distinct_keys")
    return results_df.join(totals, "table_name")


def warehouse_incremental_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the strict load for each pending delivery and return one row per delivery and table."""
    warehouse = Sandbox(spark, snapshot)
    row_counts, inbox = run_concurrently(
        spark,
        lambda: {
            row.table_name: row.row_count
            for row in table_sizes(spark, snapshot).collect()
        },
        lambda: restore_deliveries(spark, snapshot),
    )
    log_rows = []
    for delivery_no, results in load_inbox(spark, inbox, warehouse).items():
        for result in results:
            name = result.table_name
            inserted = result.rows_inserted
            row_counts[name] += inserted
            log_rows.append(
                (
                    delivery_no,
                    name,
                    result.status,
                    result.rows_read,
                    inserted,
                    row_counts[name],
                )
            )
    return create_local_df(
        spark,
        log_rows,
        f"delivery_no int, table_name string, {_LOAD_COUNTS_SCHEMA}, rows_after bigint",
    )


def load_then_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the scheduled job end to end and compare each rep's ranking before and after."""
    warehouse = Sandbox(spark, snapshot)
    inbox = restore_deliveries(spark, snapshot)
    load_and_report(spark, inbox, warehouse, new_scratch_path(spark, "reports"))

    before, after = map_concurrently(
        spark, rep_standings, [warehouse.original, warehouse.star()]
    )
    prior = before.toDF(
        "rep_key", "prior_sales", "prior_revenue", "prior_rank", "prior_category"
    )
    return after.join(prior, "rep_key", "left").select(
        *after.columns,
        "prior_rank",
        "prior_category",
        expr("total_transactions - coalesce(prior_sales, 0) AS new_sales"),
    )


def shared_warehouse_views(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the views' control totals as an analyst sees them before and after the pending loads.

    The publisher, analyst and loader use separate sessions and share only a storage location,
    which is why this dry run needs a full copy of the warehouse.
    """
    publisher, analyst, loader = (create_isolated_session(spark) for _ in range(3))
    warehouse = Warehouse(publisher, new_scratch_path(spark, "warehouse"))
    _, inbox = run_concurrently(
        spark,
        lambda: warehouse.copy_from(snapshot),
        lambda: restore_deliveries(spark, snapshot),
    )
    publish_views(publisher, warehouse, YEAR_END_CLOSE)

    open_views(analyst, warehouse.location)
    view_totals = [
        ("before", *totals) for totals in compute_view_totals(analyst).collect()
    ]
    load_inbox(loader, inbox, warehouse.full_name)
    view_totals += [
        ("after", *totals) for totals in compute_view_totals(analyst).collect()
    ]
    schema = "stage string, view_name string, row_count bigint, total_revenue double"
    return create_local_df(spark, view_totals, schema)


def load_dimension(
    spark: SparkSession, snapshot: str, spec: TableSpec = DOCTORS
) -> DataFrame:
    """Return a dimension after a strict load of its files; `loaded_in` marks the new members."""
    table = Sandbox(spark, snapshot).table(spec)
    for delivery_no, delivery_df in iter_deliveries(read_feed(spark, snapshot, spec)):
        prepare_members(table, delivery_df, delivery_no).commit()
    return table.read("loaded_in")


def incremental_fact_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the sales that the strict load appends when the dimensions are left unchanged."""
    star = open_star_schema(spark, snapshot)
    table = Sandbox(spark, star).table(SALES)
    for delivery_no, delivery_df in iter_deliveries(read_feed(spark, snapshot, SALES)):
        prepare_sales(table, delivery_df, star, delivery_no).commit()
    return table.read("loaded_in", "mark_before").filter("loaded_in IS NOT NULL")


def fact_load_with_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the outcome of the lenient load for each delivered sales row."""
    star = open_star_schema(spark, snapshot)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"), SALES)
    feed_df = read_feed(spark, snapshot, SALES)
    return load_valid_sales(
        Sandbox(spark, star).table(SALES), feed_df, star, quarantine
    )


def fact_corrections_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert late-arriving and corrected sales and return the table with each row's `action`."""
    star = open_star_schema(spark, snapshot)
    table = Sandbox(spark, star).table(SALES)
    merge_latest(table, validate_sales(read_feed(spark, snapshot, SALES), star))
    return read_with_actions(table)


def doctor_dimension_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert new and changed doctors and return the dimension with each row's `action`."""
    table = Sandbox(spark, snapshot).table(DOCTORS)
    merge_latest(
        table, validate_dimension_rows(read_feed(spark, snapshot, DOCTORS), DOCTORS)
    )
    return read_with_actions(table)


def quarterly_summary_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the quarterly summary, refreshed incrementally after each delivery's lenient load."""
    star = open_star_schema(spark, snapshot)
    table = Sandbox(spark, star).table(SALES)
    summary = QuarterlySummary(table, new_scratch_path(spark, "quarterly_summary"))
    validated_df = materialize(
        validate_sales(read_feed(spark, snapshot, SALES), star).drop("raw")
    )
    for _, delivery_df in iter_deliveries(validated_df):
        # Refresh the summary from the committed rows while the next delivery is being loaded.
        run_concurrently(
            spark,
            partial(summary.refresh, star),
            partial(append_new, table, delivery_df),
        )
    summary.refresh(star)
    return summary.read()


def csv_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the delivered sales from CSV as the loader does, listing columns that fail to cast."""
    path = new_scratch_path(spark, SALES.feed)
    write_csv(read_feed(spark, snapshot, SALES), path)
    metadata_fields = (Field("line_id", "bigint"), Field("delivery_no", "int"))
    return read_typed(
        spark, path, replace(SALES, fields=(*metadata_fields, *SALES.fields))
    )


def csv_type_inference(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer each delivered field's type from CSV without a schema, to detect schema drift."""
    return infer_delivered_types(spark, restore_deliveries(spark, snapshot))
