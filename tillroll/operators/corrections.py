"""Corrected invoices: branches send a stored invoice again, whole, and the latest version counts.

The lines of one invoice in one workbook are a version.  Each version is cleaned on its own and without
fences, since a correction may well hold unusual quantities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates, money, text
from tillroll.operators import cleaning

SUPERSEDED = "a later version was received"
NO_SALES = "no line gives a sale"


def invoice_versions(lines: DataFrame) -> DataFrame:
    """One row per invoice and workbook: when it arrived, and whether it is the invoice's latest version.

    Of versions received at the same time the greater file name is the latest.  Lines without an
    invoice number belong to no version.
    """
    versions = lines.where(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo", "file_name").agg(
        F.max("received_at").alias("received_at")
    )
    latest = versions.groupBy("InvoiceNo").agg(F.max(F.struct("received_at", "file_name")).alias("_latest"))
    return versions.join(latest, "InvoiceNo").select(
        F.col("InvoiceNo").alias("invoice_no"),
        "file_name",
        "received_at",
        (F.col("file_name") == F.col("_latest.file_name")).alias("is_latest"),
    )


def clean_corrections(lines: DataFrame, versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean lines of every invoice's latest version; descriptions and repeats are looked up within the invoice."""
    latest = versions.where("is_latest").select(F.col("invoice_no").alias("InvoiceNo"), "file_name")
    sent = cleaning.keyed_lines(lines.join(latest, ["InvoiceNo", "file_name"], "left_semi"))
    kept = (
        cleaning.fill_descriptions(sent, within=("InvoiceNo",))
        .where(cleaning.positive_values())
        .withColumn("InvoiceDate", dates.parse_invoice_ts(F.col("InvoiceDate")))
        .where(dates.in_window(F.col("InvoiceDate"), as_of))
    )
    key = ("InvoiceNo", *cleaning.SALE_KEY)
    rest = [c for c in cleaning.LINE_COLUMNS if c not in key]
    first = kept.groupBy(*key).agg(F.min(F.struct("row_id", *rest)).alias("_first")).select(*key, "_first.*")
    return cleaning.with_sale_columns(first.withColumn("Description", text.normalize_description(F.col("Description"))))


def replace_invoices(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """The stored facts with those of every corrected invoice replaced; all others keep their rows."""
    return stored.join(corrected.select("invoice_no").distinct(), "invoice_no", "left_anti").unionByName(
        corrected.withColumn("total_price", F.col("total_price").cast("double"))
    )


def correction_report(versions: DataFrame, stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per invoice with a correction: the version used, whether it was applied, rows and revenue before and after."""

    def totals(facts: DataFrame, suffix: str) -> DataFrame:
        return facts.groupBy("invoice_no").agg(
            F.count(F.lit(1)).alias(f"_rows_{suffix}"),
            F.sum(F.col("total_price").cast(money.CENTS)).cast("double").alias(f"_revenue_{suffix}"),
        )

    latest = versions.where("is_latest").select("invoice_no", "file_name")
    # Only the stored facts of corrected invoices are summed.
    before = totals(stored.join(latest, "invoice_no", "left_semi"), "before")
    both = latest.join(before, "invoice_no", "left").join(totals(corrected, "new"), "invoice_no", "left")
    return both.select(
        "invoice_no",
        "file_name",
        F.col("_rows_new").isNotNull().alias("applied"),
        F.coalesce("_rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("_rows_new", "_rows_before", F.lit(0)).alias("rows_after"),
        F.coalesce("_revenue_before", F.lit(0.0)).alias("revenue_before"),
        F.coalesce("_revenue_new", "_revenue_before", F.lit(0.0)).alias("revenue_after"),
    )


def unused_versions(versions: DataFrame, report: DataFrame) -> DataFrame:
    """The versions that changed nothing, with the reason."""
    applied = report.where("applied").select("invoice_no", "file_name")
    return versions.join(applied, ["invoice_no", "file_name"], "left_anti").select(
        "invoice_no", "file_name", "received_at", F.when(F.col("is_latest"), NO_SALES).otherwise(SUPERSEDED).alias("reason")
    )
