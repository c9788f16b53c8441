"""Building small tables of raw invoice lines for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INVOICE_LINES
from tillroll.sources.tables import normalize_invoice_lines

DEFAULTS = dict(
    file_name="f1.xlsx",
    InvoiceNo="500001",
    StockCode="10001",
    Description="RED MUG",
    Quantity=1,
    InvoiceDate="2011-05-01 10:00:00",
    UnitPrice=1.0,
    CustomerID=20001.0,
    Country="Netherlands",
)


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw lines from partial dicts; row_id and sheet_row follow list order unless given."""
    records = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "row_id": i, "sheet_row": i + 2, **r}
        records.append(tuple(full[f.name] for f in INVOICE_LINES.fields))
    return normalize_invoice_lines(spark.createDataFrame(records, INVOICE_LINES))
