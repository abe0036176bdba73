"""Cast raw feed lines to typed rows and track every cast failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    trim,
    when,
)

from starlens.functions import fields
from starlens.functions.text import quoted_name
from starlens.schema import Field, TableSpec
from starlens.sources.csv_files import RAGGED_LINE, CsvRules, read_csv

# Ingestion metadata columns, which are passed through without casting.
METADATA_COLUMNS = ("line_id", "delivery_no", RAGGED_LINE)

# The Spark type of each inferred type that is not kept as text.
INFERRED_TYPES = {"integer": "bigint", "number": "double", "boolean": "boolean"}


@dataclass(frozen=True)
class InferredExtract:
    """Typed `rows` read from files, with the record count and each column's inferred type."""

    rows: DataFrame
    record_count: int
    inferred_types: dict[str, str]


def conform_to_schema(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Match input fields to a table's columns by name and cast them, one row per line.

    Returns the metadata columns, the table's columns in schema order, and three more:
    `misfit_columns` is a comma-separated list of the fields that failed to cast and became null;
    `misfit` is true if any cast failed or the line is ragged; `raw` holds the original values.
    Columns missing from the input are null. Fields not in the schema raise RefusedFile.
    """
    dtypes = dict(lines.dtypes)
    metadata_columns = [
        name for name in dtypes if name in METADATA_COLUMNS and name not in spec.columns
    ]
    spec.refuse_unknown([name for name in dtypes if name not in metadata_columns])

    # Skip the cast for columns that already have the target type, such as a feed's key.
    fields_to_cast = [field for field in spec.fields if _needs_cast(field, dtypes)]
    string_columns = {
        field.name: expr(f"string({field.name if field.name in dtypes else 'NULL'})")
        for field in fields_to_cast
        if dtypes.get(field.name) != "string"
    }
    cast_exprs = {field.name: fields.try_cast_field(field) for field in fields_to_cast}
    typed_df = lines.withColumns(string_columns).selectExpr(
        *metadata_columns,
        *(f"{cast_exprs.get(name, name)} AS {name}" for name in spec.columns),
        f"struct({', '.join(f'string({name}) AS {name}' for name in spec.columns)}) AS raw",
    )
    failed_names_sql = "".join(
        f", if({_cast_failed_sql(field)}, '{field.name}', NULL)"
        for field in fields_to_cast
    )
    is_ragged = (
        f"{RAGGED_LINE} IS NOT NULL" if RAGGED_LINE in metadata_columns else "false"
    )
    return typed_df.selectExpr(
        "*",
        f"concat_ws(','{failed_names_sql}) AS misfit_columns",
        f"{' OR '.join([is_ragged, *map(_cast_failed_sql, fields_to_cast)])} AS misfit",
    )


def get_conforming_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that conform to the schema, typed and in the table's column order."""
    return conform_to_schema(lines, spec).filter("NOT misfit").select(*spec.columns)


def misfit_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per cast failure: line metadata, `column_name`, `raw_value` and `reason`."""
    metadata_columns = [name for name in lines.columns if name in METADATA_COLUMNS]
    failed_df = (
        conform_to_schema(lines, spec)
        .filter("misfit")
        .select(*metadata_columns, "misfit_columns", "raw.*")
    )
    failure_structs = (
        f"struct('{field.name}' AS column_name, {field.name} AS raw_value, "
        f"{fields.cast_failure_reason(field)} AS reason)"
        for field in spec.fields
    )
    return (
        failed_df.selectExpr(
            *metadata_columns,
            "misfit_columns",
            f"inline(array({', '.join(failure_structs)}))",
        )
        .filter("find_in_set(column_name, misfit_columns) > 0")
        .drop("misfit_columns")
    )


def read_typed(
    spark: SparkSession, path: str, spec: TableSpec, rules: CsvRules = CsvRules()
) -> DataFrame:
    """Read CSV files into a table's schema by header name, listing each row's cast failures."""
    return conform_to_schema(read_csv(spark, path, rules), spec).select(
        *spec.columns, "misfit_columns"
    )


def read_inferred(
    spark: SparkSession, path: str, rules: CsvRules = CsvRules()
) -> InferredExtract:
    """Read CSV files with a header row, inferring the schema with `infer_types`.

    The files are scanned twice: once to infer the types and again to load the rows. An integer
    that overflows 64 bits fails the job instead of becoming null.
    """
    lines = read_csv(spark, path, rules)
    positional_df = lines.toDF(
        *(f"field{index}" for index in range(len(lines.columns)))
    )
    column_stats = {
        row.column_name: row for row in infer_types(positional_df).collect()
    }
    inferred_types = [
        column_stats[name].inferred_type if column_stats else "empty"
        for name in positional_df.columns
    ]
    return InferredExtract(
        positional_df.select(
            *map(_cast_to_inferred_type, positional_df.columns, inferred_types)
        ).toDF(*lines.columns),
        max((row.line_count for row in column_stats.values()), default=0),
        dict(zip(lines.columns, inferred_types, strict=True)),
    )


def infer_types(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per string column and group.

    The type is empty, integer, number, boolean or text. All rows are scanned, without sampling.
    """
    columns = [
        lines[quoted_name(name)] for name in lines.columns if name not in group_by
    ]
    value_type_sql = f"""CASE WHEN NOT {fields.is_non_empty("value")} THEN 'empty'
                    WHEN {fields.matches_pattern("value", fields.INTEGER_PATTERN)} THEN 'integer'
                    WHEN {fields.matches_pattern("value", fields.NUMBER_PATTERN)} THEN 'number'
                    WHEN {fields.matches_pattern("value", fields.BOOLEAN_PATTERN)} THEN 'boolean'
                    ELSE 'text' END"""
    narrowest_type_sql = """CASE WHEN every(kind = 'empty') THEN 'empty'
                        WHEN every(kind IN ('empty', 'integer')) THEN 'integer'
                        WHEN every(kind IN ('empty', 'integer', 'number')) THEN 'number'
                        WHEN every(kind IN ('empty', 'boolean')) THEN 'boolean'
                        ELSE 'text' END"""
    return (
        lines.unpivot(list(group_by), columns, "column_name", "value")
        .groupBy(*group_by, "column_name", expr(value_type_sql).alias("kind"))
        .agg(count("*").alias("lines"))
        .groupBy(*group_by, "column_name")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(kind = 'empty', lines, 0)) AS missing_count"),
            expr(narrowest_type_sql).alias("inferred_type"),
        )
    )


def _cast_to_inferred_type(name: str, kind: str) -> Column:
    if kind not in INFERRED_TYPES:
        return col(name)
    value = trim(name).try_cast(INFERRED_TYPES[kind])
    out_of_range_error = raise_error(concat(lit("out of range: "), name))
    return when(expr(fields.is_non_empty(name)), coalesce(value, out_of_range_error))


def _needs_cast(field: Field, dtypes: dict[str, str]) -> bool:
    return field.type == "string" or dtypes.get(field.name) != field.type


def _cast_failed_sql(field: Field) -> str:
    return f"({field.name} IS NULL AND {fields.is_non_empty(f'raw.{field.name}')})"
