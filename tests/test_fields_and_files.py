"""Test raw field conversion and CSV reading and writing. All malformed inputs are synthetic."""

import datetime
import gzip
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starlens.quality.conforming import (
    conform_to_schema,
    get_conforming_rows,
    infer_types,
    misfit_fields,
    read_inferred,
    read_typed,
)
from starlens.schema import (
    DATES,
    DOCTORS,
    REPS,
    SALES,
    TERRITORIES,
    HeaderMismatchError,
)
from starlens.session import create_local_df
from starlens.sources import csv_files
from starlens.sources.csv_files import CsvRules, read_csv, read_delivery_file, write_csv
from starlens.sources.feeds import (
    delivery_file_path,
    list_deliveries,
    restore_deliveries,
)
from starlens.sources.storage import Storage
from tests.comparing import assert_rows_equal
from tests.snapshots import records

# For each column, maps raw strings to the expected converted value or rejection reason.
CONVERSIONS = {
    (SALES, "quantity_sold"): {
        **{
            "12": 12,
            "12.0": 12,
            " +7 ": 7,
            "2.5": 3,
            "-2.5": -3,
            "0" * 60 + "4": 4,
            "": None,
        },
        **{
            "2147483647.49": 2**31 - 1,
            "2147483647.5": "out_of_range",
            "9" * 50: "out_of_range",
        },
        **dict.fromkeys([" ", "1e3", "12.", ".5", "1,200", "- 1"], "malformed"),
        **dict.fromkeys(["١٢", "12\n", "\t7"], "malformed"),
    },
    (SALES, "discount_percent"): {
        **{
            "76.395": Decimal("76.40"),
            "-0.005": Decimal("-0.01"),
            "999.994": Decimal("999.99"),
        },
        **{
            "0.004" + "9" * 60: Decimal(0),
            "999.995": "out_of_range",
            "NaN": "malformed",
        },
    },
    (DATES, "date"): {
        **{" 2024-02-29 ": datetime.date(2024, 2, 29), "0001-01-01": datetime.date.min},
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-7-1", "2024-07-01 00:00"], "malformed"
        ),
    },
    (DATES, "is_weekend"): {
        " tRUE ": True,
        "False": False,
        "t": "malformed",
        "1": "malformed",
    },
    (TERRITORIES, "state"): {
        " ab ": " ab ",
        "😀" * 5: "😀" * 5,
        "abcde ": "too_long",
        "": None,
    },
}
REJECTION_REASONS = ("malformed", "out_of_range", "too_long")


@pytest.mark.parametrize("case", CONVERSIONS, ids=lambda case: case[1])
def test_conversion_rules(spark, case):
    (spec, column), outcomes = case, CONVERSIONS[case]
    raw_df = create_local_df(spark, [(text,) for text in outcomes], f"{column} string")
    assert_rows_equal(
        conform_to_schema(raw_df, spec).select(
            f"raw.{column}", column, "misfit_columns"
        ),
        [
            (
                (raw, None, column)
                if expected in REJECTION_REASONS
                else (raw, expected, "")
            )
            for raw, expected in outcomes.items()
        ],
    )
    assert_rows_equal(
        misfit_fields(raw_df, spec),
        [
            (column, raw, expected)
            for raw, expected in outcomes.items()
            if expected in REJECTION_REASONS
        ],
    )


@pytest.mark.parametrize(
    ("column", "step", "limits"),
    [
        ("sale_id", "1", (-(2**63), 2**63 - 1)),
        ("quantity_sold", "1", (-(2**31), 2**31 - 1)),
        ("revenue", "0.01", (Decimal("-9999999999.99"), Decimal("9999999999.99"))),
    ],
)
def test_numeric_conversion_matches_python_decimal_on_random_input(
    spark, column, step, limits
):
    def convert(text):
        if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
            return None
        value = Decimal(text).quantize(Decimal(step), ROUND_HALF_UP)
        return value if limits[0] <= value <= limits[1] else None

    rng = random.Random(3)
    alphabet = "9" * 20 + "0012445567..-+ e"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 22))) for _ in range(5000)]
    raw_df = create_local_df(spark, [(text,) for text in texts], f"{column} string")
    converted_df = conform_to_schema(raw_df, SALES).select(f"raw.{column}", column)
    assert_rows_equal(converted_df, [(text, convert(text)) for text in texts])


def test_conforming_rows_match_table_schema_with_missing_columns_null(spark):
    schema = "population string, territory_key string"
    raw_df = create_local_df(spark, [("3.0", "1"), ("many", "2")], schema)
    valid_df = get_conforming_rows(raw_df, TERRITORIES)
    assert valid_df.dtypes == [(field.name, field.type) for field in TERRITORIES.fields]
    assert_rows_equal(valid_df, [(1, None, None, None, 3, None)])


def test_rejects_unknown_column(spark):
    with pytest.raises(HeaderMismatchError, match="shoe_size"):
        conform_to_schema(
            create_local_df(spark, [], "rep_key string, shoe_size string"), REPS
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["a\r\nb", "\r", "\n", " x ", "  ", '"', '""', 'a\\"']
    texts += ["#1", "\x00", "\ufeffx", "😀,", "null"]
    rows = [(text, text) for text in texts] + [(None, None)]
    write_csv(
        create_local_df(spark, rows + [("", "")], "a string, b string"),
        f"{tmp_path}/out",
    )
    assert_rows_equal(read_csv(spark, f"{tmp_path}/out"), rows + [(None, None)])


@pytest.mark.parametrize("split_size", ["1k", "128m"])
@pytest.mark.parametrize("splittable", [False, True])
def test_irregular_lines_parse_consistently_across_split_sizes(
    spark, tmp_path, settings, splittable, split_size
):
    # Each case is (line template, expected doctor_name, whether the line is ragged).
    cases = [
        ("{0}, plain \n", " plain ", False),
        ("{0},windows\r\n\r\n  \r\n", "windows", False),
        ('{0},"a ""b"", c"\r\n\n \n', 'a "b", c', False),
        ("{0}\n", None, False),
        ("{0},\r\n", None, False),
        ("{0},x,\n", "x", True),
        ('{0},5",6"\n', '5"', True),
    ]
    if not splittable:
        cases += [
            (f'{{0}},"{text}"\r\n', text, False) for text in ("a\n\nb", "a\r\nb", "c\r")
        ]
    lines = [(n, *cases[n % len(cases)]) for n in range(300)]
    content = "doctor_key,doctor_name\r\n" + "".join(
        line.format(n) for n, line, *_ in lines
    )
    (tmp_path / "f.csv").write_bytes(content.encode())
    settings({"spark.sql.files.maxPartitionBytes": split_size})

    raw_df = read_delivery_file(
        spark, f"{tmp_path}/f.csv", DOCTORS, CsvRules(splittable=splittable)
    )
    assert (raw_df.rdd.getNumPartitions() > 1) == (splittable and split_size == "1k")
    actual_df = raw_df.orderBy("line_id").selectExpr(
        "int(doctor_key)", "doctor_name", "ragged_line IS NOT NULL"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (n, *rest) for n, _, *rest in lines
    ]


@pytest.mark.parametrize("splittable", [False, True])
def test_single_column_csv_distinguishes_blank_lines_from_values(
    spark, tmp_path, splittable
):
    (tmp_path / "f.csv").write_text('name\n  \n"  "\n\nlast')
    df = read_csv(spark, f"{tmp_path}/f.csv", CsvRules(splittable=splittable))
    assert_rows_equal(df, [("  ",), ("last",)])


@pytest.mark.parametrize("splittable", [False, True])
def test_strips_line_ending_from_last_field_only(spark, tmp_path, splittable):
    lines = [
        ("1,x,y", ("1", "x", "y")),
        ("1,x,y", ("1", "x", "y")),
        ("2,x\r,y", ("2", "x\r", "y")),
        ("3,é", ("3", "é", None)),
        ("4", ("4", None, None)),
        (",x,", (None, "x", None)),
        (",", (None, None, None)),
    ]
    content = "a,b,c\r\n" + "".join(f"{line}\r\n" for line, _ in lines)
    (tmp_path / "f.csv").write_bytes(content.encode())
    df = read_csv(spark, f"{tmp_path}/f.csv", CsvRules(splittable=splittable))
    assert_rows_equal(df, [row for _, row in lines])


def test_sales_reader_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "f.csv").write_text(",".join(SALES.columns) + "\n")
    conform_to_schema(
        read_delivery_file(spark, f"{tmp_path}/f.csv", SALES), SALES
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods larger than 8000 bytes instead of JIT-compiling them.
    assert max(map(int, method_sizes)) <= 8000


def test_reads_headers_on_executors_for_many_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Storage, "first_line")
    num_partitions = csv_files.DIRECT_HEADERS + 1
    write_csv(spark.range(0, 100, 1, num_partitions), f"{tmp_path}/out")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out"), [(str(n),) for n in range(100)]
    )


@pytest.mark.parametrize("direct_headers", [0, 16])
def test_resolves_columns_from_each_files_own_header(
    spark, tmp_path, monkeypatch, direct_headers
):
    monkeypatch.setattr(csv_files, "DIRECT_HEADERS", direct_headers)
    (tmp_path / "a [1] 5%.csv").write_text("sale_id,revenue,marketing_spend\n1,10,2\n")
    spreadsheet_export = '\ufeffMarketing_Spend,"revenue",sale_id\r\n4,30,2\r\n'
    (tmp_path / "b.csv").write_bytes(spreadsheet_export.encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"revenue,sale_id\n50,3\n"))
    sales_df = read_typed(spark, str(tmp_path), SALES).select(
        "sale_id", "revenue", "marketing_spend"
    )
    assert_rows_equal(sales_df, [(1, 10, 2), (2, 30, 4), (3, 50, None)])


def test_header_scan_handles_files_split_across_partitions(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(csv_files, "DIRECT_HEADERS", 0)
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "a.csv").write_text("a,b\n" + "1,2\n" * 600)
    (tmp_path / "b.csv").write_text("b,a\n" + "2,1\n" * 600)
    (tmp_path / "c.csv").write_text("a\n3\n")

    headers_df = csv_files._read_header_lines(spark, str(tmp_path))
    assert headers_df.rdd.getNumPartitions() == 7
    assert_rows_equal(headers_df.select("value"), [("a,b",), ("b,a",), ("a",)])
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [("1", "2")] * 1200 + [("3", None)]
    )


def test_header_scan_reads_one_line_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n" + "1,2\n" * 600)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"b,a\r\n" + b"2,1\r\n" * 600))
    (tmp_path / "bare.csv").write_text("a,b")
    (tmp_path / "blank.csv").write_text("\n1,2\n")
    (tmp_path / "empty.csv").write_text("")

    headers_df = csv_files._read_header_lines(spark, str(tmp_path)).select("value")
    assert_rows_equal(headers_df, [("a,b",), ("b,a",), ("a,b",), ("",)])
    scan = headers_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 4


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{tmp_path}/absent.csv")


@pytest.mark.parametrize("content", ["", "\n1\n", "sale_id,SALE_ID\n1,2\n"])
def test_rejects_missing_or_invalid_header(spark, tmp_path, content):
    (tmp_path / "f.csv").write_text(content)
    with pytest.raises(HeaderMismatchError):
        read_csv(spark, f"{tmp_path}/f.csv")


def test_extra_fields_raise_even_with_column_pruning(spark, tmp_path):
    (tmp_path / "f.csv").write_text("sale_id,revenue\n1,812,50\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_typed(spark, f"{tmp_path}/f.csv", SALES).select("sale_id").collect()


def test_ragged_line_check_counts_commas_before_running_quote_regex(
    spark, tmp_path, capsys
):
    (tmp_path / "f.csv").write_text("a,b\n")
    read_csv(spark, f"{tmp_path}/f.csv").explain("formatted")
    [condition] = re.findall("Condition : (.*)", capsys.readouterr().out)
    assert re.search(
        r"replace\( raw#\d+, ,, \)\)\) >= 2\) AND .*regexp_replace", condition
    )


def test_ragged_line_check_ignores_commas_in_quoted_fields(spark, tmp_path):
    valid_lines = ['"1,1","a,"",b"', '2,",,"', '2,",,"', ',""', '3,5"']
    ragged_lines = ['4,"a,b",', '5,"a",,', '6,a"b,,c"', ",,,"]
    (tmp_path / "f.csv").write_text(
        "\n".join(["doctor_key,doctor_name", *valid_lines, *ragged_lines])
    )
    raw_df = read_delivery_file(spark, f"{tmp_path}/f.csv", DOCTORS).orderBy("line_id")
    ragged_flags = [row.ragged_line is not None for row in raw_df.collect()]
    assert ragged_flags == [False] * len(valid_lines) + [True] * len(ragged_lines)


def test_single_mismatched_value_widens_inferred_type(spark):
    rows = [
        (" 1", "1", "TRUE", "1", "", "2024-01-01"),
        ("-2", "2.5", "false", "true", None, None),
    ]
    schema = "a string, b string, c string, d string, e string, `f.g` string"
    raw_df = create_local_df(spark, rows, schema)
    assert_rows_equal(
        infer_types(raw_df).select("column_name", "missing_count", "inferred_type"),
        [("a", 0, "integer"), ("b", 0, "number"), ("c", 0, "boolean")]
        + [("d", 0, "text"), ("e", 2, "empty"), ("f.g", 1, "text")],
    )


def test_read_inferred_casts_columns_and_pads_short_rows(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "id,a.b,ok,value,none\n 1,2.5,TRUE, x \n\n+2,3\r\n-3\n"
    )
    extract = read_inferred(spark, f"{tmp_path}/f.csv")
    assert extract.record_count == 3
    assert [*extract.inferred_types.values()] == [
        "integer",
        "number",
        "boolean",
        "text",
        "empty",
    ]
    assert extract.rows.dtypes[:3] == [
        ("id", "bigint"),
        ("a.b", "double"),
        ("ok", "boolean"),
    ]
    assert_rows_equal(
        extract.rows.drop("none"),
        [(1, 2.5, True, " x "), (2, 3.0, None, None), (-3, None, None, None)],
    )


def test_read_inferred_raises_on_integer_overflow(spark, tmp_path):
    (tmp_path / "f.csv").write_text(f"id,other\n{2**63}\n")
    with pytest.raises(Exception, match="out of range"):
        read_inferred(spark, f"{tmp_path}/f.csv").rows.collect()


def test_restore_preserves_line_order_across_part_files(spark, make_snapshot, settings):
    lines = [((n * 37) % 500, 4, (n * 37) % 500) for n in range(500)]
    snapshot = make_snapshot(
        feed_doctor=records("line_id delivery_no doctor_key", *lines)
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = list_deliveries(
        spark, restore_deliveries(spark, snapshot, [DOCTORS, REPS])
    )[4]

    doctors_df = read_delivery_file(spark, delivery_file_path(folder, DOCTORS), DOCTORS)
    assert len(doctors_df.inputFiles()) > 1
    assert [
        int(row.doctor_key) for row in doctors_df.orderBy("line_id").collect()
    ] == list(range(500))
    assert (
        read_delivery_file(spark, delivery_file_path(folder, REPS), REPS).count() == 0
    )


def test_restore_preserves_line_order_with_max_records_per_file(
    spark, make_snapshot, settings
):
    lines = [((n * 37) % 500, 4, (n * 37) % 500) for n in range(500)]
    snapshot = make_snapshot(
        feed_doctor=records("line_id delivery_no doctor_key", *lines)
    )
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxRecordsPerFile": "25"}
    )
    folder = list_deliveries(spark, restore_deliveries(spark, snapshot, [DOCTORS]))[4]

    doctors_df = read_delivery_file(spark, delivery_file_path(folder, DOCTORS), DOCTORS)
    assert len(doctors_df.inputFiles()) == 20
    assert [
        int(row.doctor_key) for row in doctors_df.orderBy("line_id").collect()
    ] == list(range(500))
