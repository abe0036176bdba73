"""Star schema definition: five dimension tables and one sales fact table.

Parquet does not enforce key, length or NOT NULL constraints, so they are declared here and the
loaders validate them before a row becomes visible.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


class HeaderMismatchError(ValueError):
    """Raised when a file's header does not match the table schema, so no rows can be read."""


class RejectedRowsError(RuntimeError):
    """Raised when the target table rejects rows. None of the rejected rows are stored."""


@dataclass(frozen=True)
class Field:
    """A column definition: name, Spark SQL type and constraints."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    refers_to: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table schema (primary key first) and the name of the feed that archives its deliveries."""

    name: str
    feed: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def without_text_limits(self) -> TableSpec:
        return replace(
            self, fields=tuple(replace(f, max_length=None) for f in self.fields)
        )

    def refuse_unknown(self, column_names: Iterable[str]) -> None:
        unknown_cols = [name for name in column_names if name not in self.columns]
        if unknown_cols:
            raise HeaderMismatchError(
                f"{self.name} has no column for the fields {unknown_cols}"
            )


DATES = TableSpec(
    "dim_date",
    "feed_date",
    (
        Field("date_key", "bigint", required=True),
        Field("date", "date", required=True),
        Field("day", "int"),
        Field("month", "int"),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("day_of_week", "int"),
        Field("month_name", "string", 20),
        Field("is_weekend", "boolean"),
    ),
)

REPS = TableSpec(
    "dim_sales_rep",
    "feed_sales_rep",
    (
        Field("rep_key", "bigint", required=True),
        Field("rep_name", "string", 100),
        Field("region", "string", 50),
        Field("team", "string", 50),
        Field("hire_date", "date"),
        Field("experience_years", "int"),
        Field("performance_tier", "string", 20),
    ),
)

DOCTORS = TableSpec(
    "dim_doctor",
    "feed_doctor",
    (
        Field("doctor_key", "bigint", required=True),
        Field("doctor_name", "string", 100),
        Field("specialty", "string", 100),
        Field("hospital", "string", 100),
        Field("city", "string", 100),
        Field("prescription_volume", "string", 20),
    ),
)

PRODUCTS = TableSpec(
    "dim_product",
    "feed_product",
    (
        Field("product_key", "bigint", required=True),
        Field("product_name", "string", 100),
        Field("category", "string", 100),
        Field("unit_price", "decimal(10,2)"),
        Field("launch_date", "date"),
        Field("patent_status", "string", 50),
    ),
)

TERRITORIES = TableSpec(
    "dim_territory",
    "feed_territory",
    (
        Field("territory_key", "bigint", required=True),
        Field("territory_name", "string", 100),
        Field("region", "string", 50),
        Field("state", "string", 5),
        Field("population", "int"),
        Field("market_potential", "string", 20),
    ),
)

SALES = TableSpec(
    "fact_sales",
    "feed_sales",
    (
        Field("sale_id", "bigint", required=True),
        Field("date_key", "bigint", refers_to=DATES.name),
        Field("rep_key", "bigint", refers_to=REPS.name),
        Field("doctor_key", "bigint", refers_to=DOCTORS.name),
        Field("product_key", "bigint", refers_to=PRODUCTS.name),
        Field("territory_key", "bigint", refers_to=TERRITORIES.name),
        Field("quantity_sold", "int"),
        Field("revenue", "decimal(12,2)"),
        Field("discount_percent", "decimal(5,2)"),
        Field("marketing_spend", "decimal(10,2)"),
    ),
)

DIMENSIONS = (DATES, REPS, DOCTORS, PRODUCTS, TERRITORIES)

# Load order: dimensions first, because a sale's foreign keys must reference existing rows.
TABLES = (*DIMENSIONS, SALES)
