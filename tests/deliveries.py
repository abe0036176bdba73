"""Helpers for building CSV test deliveries. All data is synthetic."""

from starlens.schema import SALES, TABLES
from starlens.sources.feeds import delivered_columns

SALES_HEADER = ",".join(delivered_columns(SALES))

DIMENSION_CSVS = {
    "dim_date": "date_key,date,year,quarter\n1,2024-01-05,2024,1\n2,2024-04-05,2024,2\n",
    "dim_sales_rep": "rep_key,rep_name\n1,Ann\n",
    "dim_doctor": "doctor_key,doctor_name\n1,Bo\n",
    "dim_product": "product_key,product_name\n1,Salve\n",
    "dim_territory": "territory_key,territory_name,region\n1,Cove,Coastal\n",
}


def make_sales_csv(*records: tuple) -> str:
    """Build a sales CSV from (sale_id, revenue[, date_key]) tuples; other fields default to 1."""
    rows = (
        f"{sale_id},{date_key[0] if date_key else 1},1,1,1,1,1,1,1,{revenue}"
        for sale_id, revenue, *date_key in records
    )
    return "\n".join([SALES_HEADER, *rows]) + "\n"


def write_delivery(folder, **files: str) -> str:
    """Write the given CSV files, plus a header-only file for every other table."""
    folder.mkdir(parents=True)
    for spec in TABLES:
        header_only = ",".join(delivered_columns(spec)) + "\n"
        (folder / f"{spec.name}.csv").write_text(files.get(spec.name, header_only))
    return str(folder)
