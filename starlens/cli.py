"""Command-line interface: `python -m starlens <command>`."""

from __future__ import annotations

import datetime
import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import starlens
from starlens.forecasting import revenue_model
from starlens.forecasting.forest import DEFAULT_FOREST_SETTINGS, Forest, ForestSettings
from starlens.loading.deliveries import load_delivery, load_into_database, recover_sales
from starlens.loading.journal import LoadJournal
from starlens.loading.strict import REJECTED, LoadResult
from starlens.plans.publishing import export_star
from starlens.plans.scheduled import load_and_report
from starlens.quality.conforming import read_inferred
from starlens.reports.insights import insights_report, render_report
from starlens.reports.views import publish_views, run_sql
from starlens.schema import SALES, TABLES
from starlens.session import build_session
from starlens.sources.csv_files import CsvRules
from starlens.sources.jdbc import Database
from starlens.sources.tables import Versions
from starlens.sources.warehouse import Warehouse
from starlens.streaming.loads import ContinuousLoad

MAX_DISPLAY_ROWS = 30
MAX_DISPLAY_FEATURES = 10

JOB_PACKAGES = (
    "forecasting",
    "loading",
    "plans",
    "quality",
    "questions",
    "reports",
    "streaming",
)

_TABLE_SPECS = {spec.name: spec for spec in TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a delivered file was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if options.run is _list:
        return _list()
    spark = build_session(settings=_parse_settings(options.conf))
    try:
        return options.run(spark, options) or 0
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in `JOB_PACKAGES` that map a session and a source to a DataFrame."""
    packages = (importlib.import_module(f"starlens.{name}") for name in JOB_PACKAGES)
    jobs = {}
    for info in (
        m for p in packages for m in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    ):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            has_job_params = required in (["spark", "source"], ["spark", "snapshot"])
            if (
                has_job_params
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs[name] = function
    return jobs


def _parse_settings(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _build_csv_rules(options: Namespace) -> CsvRules:
    return CsvRules(
        not options.refuse_short_lines, options.splittable, options.splittable_table
    )


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database).create_tables()


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    print(f"tables ready in {_warehouse(spark, options).location}")


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load the six CSV files in a delivery folder."""
    warehouse = _warehouse(spark, options)
    csv_options = _build_csv_rules(options)
    results = load_delivery(
        spark, options.folder, warehouse, options.delivery_no, csv_options
    )
    return _print_results(results)


def _load_database(spark: SparkSession, options: Namespace) -> int:
    """Load a delivery folder into a SQL database warehouse over JDBC."""
    database = Database(spark, options.url, _parse_settings(options.jdbc))
    csv_options = _build_csv_rules(options)
    return _print_results(
        load_into_database(options.folder, database, options.schema, csv_options)
    )


def _recover(spark: SparkSession, options: Namespace) -> int:
    """Backfill a failed delivery's corrected sales file, even if the watermark has passed it."""
    csv_options = _build_csv_rules(options)
    result = recover_sales(
        spark, options.folder, options.warehouse, options.delivery_no, csv_options
    )
    return _print_results([result])


def _outstanding(spark: SparkSession, options: Namespace) -> None:
    """List delivered files that have not been loaded, with the reason for each."""
    _show_or_write(
        LoadJournal(Warehouse(spark, options.warehouse)).outstanding(), options.output
    )


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Read CSV files with a header row, inferring the schema."""
    extract = read_inferred(spark, options.files, _build_csv_rules(options))
    print(f"{extract.record_count} records read")
    _show_or_write(extract.rows, options.output)


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Load pending deliveries from an inbox, then refresh the dashboard data and findings."""
    warehouse = _warehouse(spark, options)
    run = load_and_report(
        spark, options.inbox, warehouse, options.reports, _build_csv_rules(options)
    )
    exit_codes = [
        _print_results(results, f"delivery {n}, ") for n, results in run.loads.items()
    ]
    print(f"reports written to {run.reports_folder}")
    return max(exit_codes, default=0)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Stream valid records into one table as deliveries arrive, quarantining invalid records."""
    table = _warehouse(spark, options).table(_TABLE_SPECS[options.table])
    loader = ContinuousLoad(table, options.state, options.warehouse)
    loader.start(
        options.inbox, options.every, _build_csv_rules(options)
    ).awaitTermination()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the six tables as CSV files compatible with `load`."""
    print(f"exported to {export_star(spark, options.source, options.location)}")


def _list() -> int:
    """List the reports, checks and dry runs available to `run`."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a report, check or dry run by name."""
    job = discover_jobs().get(options.name)
    if job is None:
        raise SystemExit(f"nothing is called {options.name!r}; see `starlens list`")
    job_kwargs = {"as_of": options.as_of} if options.as_of else {}
    if job_kwargs and "as_of" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} does not depend on a date, so it takes no --as-of"
        )
    _show_or_write(job(spark, options.source, **job_kwargs), options.output)


def _views(spark: SparkSession, options: Namespace) -> None:
    """Publish the five views to the warehouse so they are available to all sessions."""
    publish_views(spark, _warehouse(spark, options), options.as_of)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the five views and six tables."""
    _show_or_write(
        run_sql(spark, options.source, options.text, options.as_of), options.output
    )


def _findings(spark: SparkSession, options: Namespace) -> None:
    """Print the business findings."""
    print(render_report(insights_report(spark, options.source)), end="")


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and save the revenue model, then print its metrics and top features."""
    settings = ForestSettings(options.trees, options.max_depth)
    result = revenue_model.train(spark, options.source, settings=settings)
    if result is None:
        raise SystemExit("too few complete monthly segments to train on")
    result.publish(options.model)
    result.metrics().show()
    result.importances().show(MAX_DISPLAY_FEATURES, truncate=False)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score Parquet data in the `lag_features` schema using a saved revenue model."""
    model = Forest.load(spark, options.model)
    input_df = spark.read.parquet(options.rows)
    _show_or_write(model.predict(input_df, "predicted_revenue"), options.output)


def _print_results(results: Sequence[LoadResult], prefix: str = "") -> int:
    for result in results:
        print(f"{prefix}{result}")
    return int(any(result.status == REJECTED for result in results))


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
        return
    versions = Versions(df.sparkSession, output_path)
    with versions.new() as version_dir:
        df.write.parquet(version_dir)
    print(f"written to {versions.current()}")


_ARGUMENTS = {
    "source": {"help": "a warehouse, or a snapshot folder of <table>.parquet"},
    "warehouse": {"help": "the warehouse's folder"},
    "folder": {"help": "a folder of <table>.csv"},
    "inbox": {"help": "a folder of delivery_no=<n> folders"},
    "reports": {"help": "where to publish the reports"},
    "location": {"help": "where to publish the export"},
    "state": {"help": "where to keep the stream's progress and quarantine"},
    "model": {"help": "where the model is kept"},
    "rows": {"help": "the Parquet rows to score"},
    "name": {"help": "a name from `list`"},
    "text": {"help": "the SQL statement"},
    "url": {"help": "the database's JDBC URL"},
    "files": {"help": "a CSV file, or a folder of them"},
    "--jdbc": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a JDBC option",
    },
    "--schema": {"help": "the database schema that holds the tables"},
    "--splittable": {
        "action": "store_true",
        "help": "promise that no field has a line break",
    },
    "--splittable-table": {
        "action": "append",
        "default": [],
        "choices": _TABLE_SPECS,
        "help": "promise that for one table",
    },
    "--refuse-short-lines": {
        "action": "store_true",
        "help": "do not pad short lines with nulls",
    },
    "--database": {
        "help": "also register the tables in the catalog under this database"
    },
    "--delivery-no": {
        "type": int,
        "help": "if the folder is not named delivery_no=<n>",
    },
    "--table": {"choices": _TABLE_SPECS, "default": SALES.name},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--as-of": {
        "type": datetime.date.fromisoformat,
        "help": "measure recency up to this day",
    },
    "--output": {
        "help": "publish the whole result as Parquet here, instead of showing its start"
    },
    "--trees": {"type": int, "default": DEFAULT_FOREST_SETTINGS.trees},
    "--max-depth": {"type": int, "default": DEFAULT_FOREST_SETTINGS.max_depth},
}

_CSV_FLAGS = "--splittable --splittable-table --refuse-short-lines"

_COMMANDS = {
    "create": (_create, "warehouse --database"),
    "load": (_load, f"folder warehouse --database --delivery-no {_CSV_FLAGS}"),
    "load-database": (_load_database, f"folder url --jdbc --schema {_CSV_FLAGS}"),
    "recover": (_recover, f"folder warehouse --delivery-no {_CSV_FLAGS}"),
    "outstanding": (_outstanding, "warehouse --output"),
    "refresh": (_refresh, f"inbox warehouse reports --database {_CSV_FLAGS}"),
    "follow": (
        _follow,
        f"inbox warehouse state --database --table --every {_CSV_FLAGS}",
    ),
    "extract": (_extract, f"files --output {_CSV_FLAGS}"),
    "export": (_export, "source location"),
    "list": (_list, ""),
    "run": (_run, "name source --as-of --output"),
    "views": (_views, "warehouse --database --as-of"),
    "sql": (_sql, "source text --as-of --output"),
    "findings": (_findings, "source"),
    "train": (_train, "source model --trees --max-depth"),
    "score": (_score, "model rows --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starlens", description=starlens.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
