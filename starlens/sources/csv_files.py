"""Lossless reading and writing of UTF-8 CSV files with a header row.

A "file" here may also be a directory of part files, each with its own header on the first line. LF
and CRLF line endings may be mixed, and lines that are empty or contain only spaces are skipped.
Empty fields are read as null. Parsing depends only on the caller's `CsvRules`, never on
file size.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from starlens.functions.text import quoted_name
from starlens.operators.rows import first_row_per_partition, union_all
from starlens.schema import HeaderMismatchError, TableSpec
from starlens.session import create_isolated_session
from starlens.sources.storage import Storage, without_wildcards

# Quotes are escaped by doubling, as in RFC 4180, so a backslash is an ordinary character.
_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}

WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum records per output part file: about 35 MB of sales data.
MAX_ROWS_PER_FILE = 500_000

# Column holding the raw text of a line with an invalid field count; null for all other lines.
RAGGED_LINE = "ragged_line"

# Up to this many files, reading headers on the driver is faster than launching a Spark job.
DIRECT_HEADERS = 16

# Sort key for the lines of one delivered file: part file name, then position within the part.
_LINE_ID_SQL = """struct(struct(_metadata.file_name, _metadata.file_block_start) AS part,
                     monotonically_increasing_id() AS position)"""

# Internal column names. The leading space prevents collisions, since header names are trimmed.
_COUNT = " count"
_LAST = " last"
_PLACE = " place"
_RAGGED = " ragged"
_RAW = " raw"
_SPARE = " spare"

# Matches a quoted field. The quote comes first so that the lookbehind only runs at a quote.
_QUOTED_FIELD_PATTERN = r'"(?<![^,\n]")(?:[^"]++|"")*+"'

type Paths = str | list[str]
type Header = tuple[str, ...]


@dataclass(frozen=True)
class CsvRules:
    """Parsing options that reflect the file format agreed with the data producer.

    With `pad_short_lines`, missing trailing fields are read as null. Without it, a short line is
    malformed, like one with too many fields, which detects truncated files.

    `splittable` declares that no field contains a line break, so a large file can be split across
    tasks. Otherwise each part file is read by a single task. `splittable_tables` declares this for
    specific tables in a delivery, such as the large, purely numeric sales table.
    """

    pad_short_lines: bool = True
    splittable: bool = False
    splittable_tables: Collection[str] = ()


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new directory of CSV part files with headers. Empty strings read back as null.

    A file that may contain quoted line breaks must be read by a single task, so each part is capped
    at `MAX_ROWS_PER_FILE` records, or at `spark.sql.files.maxRecordsPerFile` if that is set.
    """
    configured_max = int(
        rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_records = configured_max if configured_max > 0 else MAX_ROWS_PER_FILE
    writer = rows.write.options(**WRITE_OPTIONS, maxRecordsPerFile=max_records)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: Paths, rules: CsvRules = CsvRules(), **options
) -> DataFrame:
    """Read all fields as strings, mapping each file's columns by its own header.

    A missing file raises FileNotFoundError, and a line with an invalid field count fails the job.
    `options` are passed to Spark's reader.
    """
    dfs = []
    for header, paths in _group_paths_by_header(spark, path).items():
        malformed_line = col(_RAGGED)
        error_message = concat(
            lit(f"MALFORMED line, expected {len(header)} fields: "), malformed_line
        )
        is_valid = when(malformed_line.isNull(), True).otherwise(
            raise_error(error_message)
        )
        records_df = _parse_records(spark, paths, header, rules, options)
        dfs.append(records_df.filter(is_valid).drop(_PLACE, _RAGGED))
    return union_all(dfs, allow_missing=True)


def read_delivery_file(
    spark: SparkSession,
    path: Paths,
    spec: TableSpec,
    rules: CsvRules = CsvRules(),
    **options,
) -> DataFrame:
    """Read one table's file for loading, as string columns plus `line_id` and `ragged_line`."""
    rules = replace(
        rules, splittable=rules.splittable or spec.name in rules.splittable_tables
    )
    dfs = []
    for header, paths in _group_paths_by_header(spark, path).items():
        spec.refuse_unknown(header)
        records_df = _parse_records(spark, paths, header, rules, options)
        dfs.append(
            records_df.withColumnsRenamed({_PLACE: "line_id", _RAGGED: RAGGED_LINE})
        )
    return union_all(dfs, allow_missing=True)


def _parse_records(
    spark: SparkSession, paths: Paths, header: Header, rules: CsvRules, options: dict
) -> DataFrame:
    """Parse non-blank records into a line ID, their fields and, if malformed, their raw text.

    Spark's parser supports one line separator at a time and does not report why a record is
    corrupt. It does expose the raw text of any record whose field count differs from the schema,
    so an extra column is added to the schema to force that mismatch.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _SPARE, _RAW)]
    )
    reader = spark.read.options(**_DIALECT, **options, columnPruning=False)
    records_df = reader.csv(
        paths, schema, multiLine=not rules.splittable, columnNameOfCorruptRecord=_RAW
    )

    raw_col = quoted_name(_RAW)
    fields = [quoted_name(name) for name in header]
    is_blank = rf"coalesce({fields[0]}, '') < '!' AND {raw_col} RLIKE r'\A[\x00- ]*\z'"
    unquoted_text = f"""if(contains({raw_col}, '"'), regexp_replace({raw_col}, r'{_QUOTED_FIELD_PATTERN}', ''), {raw_col})"""
    field_count_df = records_df.filter(f"({is_blank}) IS NOT TRUE").selectExpr(
        "*",
        f"{_LINE_ID_SQL} AS `{_PLACE}`",
        f"{_comma_count_sql(unquoted_text)} + 1 AS `{_COUNT}`",
    )

    # Only a record's last field can retain the CR of a CRLF. Stripping it from every column would
    # make a load's generated method too large for the JVM to compile.
    last_field = quoted_name(_LAST)
    has_trailing_cr = (
        rf"""endswith({last_field}, '\r') AND {raw_col} NOT RLIKE r'\r"\s*\z'"""
    )
    stripped_field = f"nullif(left({last_field}, length({last_field}) - 1), '')"
    stripped_df = field_count_df.withColumn(
        _LAST, expr(f"try_element_at(array({', '.join(fields)}), `{_COUNT}`)")
    ).withColumn(_LAST, expr(f"if({has_trailing_cr}, {stripped_field}, {last_field})"))

    def strip_trailing_cr(field: str, position: int) -> str:
        return f"if(`{_COUNT}` = {position}, {last_field}, {field}) AS {field}"

    if rules.pad_short_lines:
        # Filtering on malformed lines recomputes the field count. Quoting can only lower the number
        # of delimiters, so check the raw comma count first to short-circuit when it is too low.
        has_invalid_count = f"{_comma_count_sql(raw_col)} >= {len(header)} AND `{_COUNT}` > {len(header)}"
    else:
        has_invalid_count = f"`{_COUNT}` <> {len(header)}"
    return stripped_df.selectExpr(
        f"`{_PLACE}`",
        *(
            strip_trailing_cr(field, position)
            for position, field in enumerate(fields, start=1)
        ),
        *map(quoted_name, records_df.columns[len(schema) :]),
        f"""CASE WHEN {raw_col} IS NULL THEN concat_ws(',', {", ".join(fields)}, `{_SPARE}`)
                 WHEN {has_invalid_count} THEN {raw_col} END AS `{_RAGGED}`""",
    )


def _comma_count_sql(text: str) -> str:
    return f"octet_length({text}) - octet_length(replace({text}, ','))"


def _group_paths_by_header(spark: SparkSession, path: Paths) -> dict[Header, Paths]:
    """Group input paths by header, since Spark would apply one file's header to all files."""
    try:
        files = spark.read.text(path)._jdf.inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no file at {path}") from error
        raise

    if len(files) <= DIRECT_HEADERS:
        first_lines = [(uri, Storage(spark, uri).first_line(uri)) for uri in files]
    else:
        headers_df = _read_header_lines(spark, path)
        if len(distinct_headers := headers_df.select("value").distinct().take(2)) == 1:
            return {_parse_header(distinct_headers[0].value): path}
        first_lines = headers_df.collect()

    paths_by_header = defaultdict(list)
    for uri, line in sorted(first_lines):
        if line is not None:
            paths_by_header[_parse_header(line)].append(without_wildcards(unquote(uri)))
    if not paths_by_header:
        raise HeaderMismatchError(f"no header in {path}")
    return (
        paths_by_header
        if len(paths_by_header) > 1
        else dict.fromkeys(paths_by_header, path)
    )


def _read_header_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Return each file's `file_path` and first line. Each task reads one line of one split."""
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.files.openCostInBytes", "1t")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = session.read.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return (
        first_row_per_partition(lines_df)
        .filter("file_block_start = 0")
        .drop("file_block_start")
    )


def _parse_header(header: str) -> Header:
    fields = next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")]))
    names = tuple(field.strip().lower() for field in fields)
    if not any(names) or len(set(names)) < len(names):
        raise HeaderMismatchError(f"a header must name each field once: {header!r}")
    return names
