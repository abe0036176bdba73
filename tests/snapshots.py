"""Build small snapshots for tests. All names, numbers and corrupted values are synthetic."""

import datetime
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from starlens.schema import (
    DATES,
    DIMENSIONS,
    DOCTORS,
    PRODUCTS,
    REPS,
    SALES,
    TABLES,
    TERRITORIES,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

NAMES = [
    "Ab",
    "ab",
    "Ab ",
    "",
    "Zé",
    "～",
    "😀",
    'q"u,o\\',
    "two\r\nlines",
    "null",
    "50%",
    None,
]
REGIONS = ["Coastal", "Coastal", "Lakeside", "lakeside", "Prairie ", "a.b`c", None]
AMOUNTS = [
    "0",
    "0.10",
    "0.30",
    "1",
    "3",
    "-3",
    "100",
    "100",
    "99.99",
    "2500.50",
    "-100",
    None,
]
MALFORMED_VALUES = [
    " ",
    "1e3",
    "12.",
    ".5",
    "1,200",
    "١٢",
    "12\n",
    "\t7",
    "yes",
    "2024-02-30",
]
MALFORMED_VALUES += ["9" * 45, "x" * 101]

FIRST_DAY = datetime.date(2024, 6, 29)
DIMENSION_ROW_COUNTS = {DATES: 70, REPS: 30, DOCTORS: 80, PRODUCTS: 14, TERRITORIES: 16}


def write_snapshot(folder, **tables) -> str:
    """Write all twelve tables as Parquet. Omitted tables are empty; omitted columns are null."""
    for spec in TABLES:
        typed_columns = [(field.name, ARROW_TYPES[field.type]) for field in spec.fields]
        raw_columns = [
            (name, dtype if dtype == pa.int64() else pa.string())
            for name, dtype in typed_columns
        ]
        metadata_columns = [("line_id", pa.int64()), ("delivery_no", pa.int32())]
        for name, columns in (
            (spec.name, typed_columns),
            (spec.feed, metadata_columns + raw_columns),
        ):
            table = pa.Table.from_pylist(tables.pop(name, []), pa.schema(columns))
            pq.write_table(table, f"{folder}/{name}.parquet")
    assert not tables, f"unknown tables: {sorted(tables)}"
    return str(folder)


def records(columns: str, *rows) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def sales(columns: str, *rows) -> list[dict]:
    """Build rows like `records`, assigning `sale_id` from 1 and casting amounts to decimals."""
    decimal_columns = {
        field.name for field in SALES.fields if field.type.startswith("decimal")
    }
    return [
        {
            "sale_id": n,
            **{
                k: _to_decimal(v) if k in decimal_columns else v for k, v in row.items()
            },
        }
        for n, row in enumerate(records(columns, *rows), start=1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        spec.name: [_generate_dimension_row(rng, spec, key) for key in range(-1, count)]
        for spec, count in DIMENSION_ROW_COUNTS.items()
    }
    stored_sales = [
        _generate_sale(rng, sale_id, spill=2) for sale_id in range(-3, 1500, 3)
    ]
    stored_sales += [
        {**rng.choice(stored_sales[:8]), "sale_id": 1500 + n} for n in range(12)
    ]
    tables[SALES.name] = stored_sales
    for spec in TABLES:
        lines = [
            {"delivery_no": delivery_no, **line}
            for delivery_index, delivery_no in enumerate((2, 3, 5, 8, 9, 10, 11))
            for line in _generate_delivery_file(rng, spec, delivery_index, stored_sales)
        ]
        # Line IDs are unique but independent of delivery order and stored row order.
        line_ids = rng.sample(range(-5, 5 * len(lines)), len(lines))
        tables[spec.feed] = [{**line, "line_id": n} for line, n in zip(lines, line_ids)]
    return tables


def _to_decimal(value):
    return None if value is None else Decimal(str(value))


def _generate_dimension_row(rng, spec, key) -> dict:
    choice = rng.choice
    day = FIRST_DAY + datetime.timedelta(days=11 * (key - key % 7 // 6))
    random_date = choice(
        [None, datetime.date(2019, 2, 28), day + datetime.timedelta(days=33 * key)]
    )
    quarter = (day.month + 2) // 3
    date_parts = [
        choice([part] * 15 + [None]) for part in (day.day, day.month, quarter, day.year)
    ]
    values = {
        DATES: [
            day,
            *date_parts,
            day.weekday(),
            f"{day:%B}",
            choice([True, False, None]),
        ],
        REPS: [
            choice(NAMES),
            choice(REGIONS),
            choice(["A", None]),
            random_date,
            key % 5,
            choice("GGGS"),
        ],
        DOCTORS: [
            choice(NAMES),
            choice(NAMES[:4] + [None]),
            choice(NAMES),
            " Town ",
            "😀" * 20,
        ],
        PRODUCTS: [
            choice(NAMES),
            choice(["Eye Care"] * 4 + ["é", None]),
            _to_decimal(choice(AMOUNTS)),
        ]
        + [random_date, choice(["Protected", None])],
        TERRITORIES: [
            choice(NAMES),
            choice(REGIONS),
            "QB",
            choice([0, 1000, 1000, None]),
        ]
        + [choice(["High", "High", "High", "high", "Low", "Low", None])],
    }
    return dict(zip(spec.columns, [key, *values[spec]], strict=True))


def _generate_sale(rng, sale_id, spill=0) -> dict:
    """Generate a sale skewed toward low keys; a positive `spill` allows orphaned foreign keys."""
    sale = {"sale_id": sale_id}
    for spec, count in DIMENSION_ROW_COUNTS.items():
        skew = 1 if spec is DATES else 2
        key = int(rng.random() ** skew * (count + spill + 1)) - 1
        sale[spec.key] = rng.choice([key] * 20 + [None])
    sale["quantity_sold"] = rng.choice([1, 2, 3, 3, 40, 0, -2, None])
    for measure in ("revenue", "marketing_spend"):
        sale[measure] = _to_decimal(rng.choice(AMOUNTS))
    sale["discount_percent"] = _to_decimal(
        rng.choice(["0", "12.50", "33.33", "50", "100", None])
    )
    return sale


def _generate_delivery_file(rng, spec, delivery_index, stored_sales) -> list[dict]:
    """Generate one delivery file. Indexes 0, 3 and 6 are valid; the rest have an invalid file."""
    if spec in DIMENSIONS:
        count = DIMENSION_ROW_COUNTS[spec]
        keys = [
            rng.randrange(count - 2, count + 2 * delivery_index + 2) for _ in range(8)
        ]
        lines = [
            _to_raw_line(rng, spec, _generate_dimension_row(rng, spec, key))
            for key in keys
        ]
        if delivery_index == 1 and spec is not DATES:
            for line in lines[:4]:
                line[rng.choice(spec.attributes)] = rng.choice(MALFORMED_VALUES)
            lines[4][spec.key] = None
        if delivery_index == 5 and spec is DATES:
            lines[0]["date"], lines[1]["is_weekend"] = "", "yes"
        return [] if delivery_index == 3 and spec is PRODUCTS else lines

    new_sales = [
        _generate_sale(
            rng, 2000 + 100 * delivery_index + n, spill=int(delivery_index == 3)
        )
        for n in range(25)
    ]
    old_sales = [
        _generate_sale(rng, sale_id)
        for sale_id in (
            None,
            0,
            -3,
            3,
            3,
            4,
            4,
            5 + delivery_index,
            300 + delivery_index,
        )
    ]
    lines = [
        _to_raw_line(rng, spec, sale)
        for sale in new_sales + old_sales + rng.sample(stored_sales, 3)
    ]
    for line in rng.sample(lines[25:], 3) + (lines[:12] if delivery_index == 2 else []):
        line[rng.choice(spec.columns[6:])] = rng.choice(MALFORMED_VALUES + ["999.995"])
    if delivery_index == 4:
        lines += [dict(lines[0]), {**lines[1], "revenue": "7"}]
    if delivery_index == 5:
        lines[0]["doctor_key"] = lines[0]["rep_key"] = 777
    return lines


def _to_raw_line(rng, spec, row) -> dict:
    line = {}
    for field in spec.fields:
        value = row[field.name]
        if field.type in ("bigint", "string"):
            line[field.name] = value
        elif value is None:
            line[field.name] = rng.choice([None, ""])
        elif field.type in ("date", "boolean"):
            line[field.name] = rng.choice([f"{value}", f" {value} ".upper()])
        else:
            line[field.name] = rng.choice(
                [f"{value}", f" {value:+.2f} ", f"{value:.2f}5"]
            )
    return line
