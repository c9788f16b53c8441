"""Parquet tables under a folder, one ``<name>.parquet`` per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a warehouse or delivery table with its declared schema."""
    schema = schemas.WAREHOUSE_TABLES.get(name)
    if name == "deliveries":
        schema = schemas.DELIVERIES
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def nan_to_null(column: str):
    """Spreadsheet exports write missing numbers as NaN; the engine treats them as SQL NULL."""
    return F.nanvl(F.col(column), F.lit(None).cast("double"))


def normalize_invoice_lines(raw: DataFrame, *carry: str) -> DataFrame:
    """Raw lines with NaN prices and customer ids turned into NULL, in the declared column order, then ``carry``."""
    return raw.select(
        *[
            nan_to_null(f.name).alias(f.name) if f.name in ("UnitPrice", "CustomerID") else F.col(f.name)
            for f in schemas.INVOICE_LINES.fields
        ],
        *carry,
    )


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw workbook lines with the declared schema; NaN read as NULL."""
    raw = spark.read.schema(schemas.INVOICE_LINES).parquet(table_path(tables_dir, "invoice_lines"))
    return normalize_invoice_lines(raw)


def read_correction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of corrected invoices, as raw workbook lines with the time their workbook arrived; NaN read as NULL."""
    lines = spark.read.schema(schemas.CORRECTION_LINES).parquet(table_path(tables_dir, "correction_lines"))
    return lines.withColumns({c: nan_to_null(c) for c in ("UnitPrice", "CustomerID")})


def read_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five star-schema tables of a warehouse folder."""
    return {name: read_table(spark, tables_dir, name) for name in schemas.WAREHOUSE_TABLES}
