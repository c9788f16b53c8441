"""Jobs that change stored sales after the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import corrections, loading
from tillroll.plans.warehouse_jobs import DIMENSIONS, load_dimensions
from tillroll.sources.store import Warehouse
from tillroll.sources.tables import read_correction_lines, read_table


def correct_stored_invoices(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Replace stored invoices by the corrected versions that branches sent later; one row per corrected invoice.

    The given tables stay as they are.  ``target``, a fresh folder of the session's shared folder unless
    given, receives the corrected ``sales_fact``, the members to add to each dimension, and
    ``unused_versions`` with the reason why each of them changed nothing.  Correcting twice gives the
    same facts.  A code with several product rows counts once, under its smallest product id.
    """
    target = target or runtime.new_work_dir(spark, "corrections")
    lines = read_correction_lines(spark, tables_dir)
    versions = corrections.invoice_versions(lines)
    corrections.clean_corrections(lines, versions, as_of or runtime.default_as_of()).write.parquet(f"{target}/clean_lines")
    clean = spark.read.parquet(f"{target}/clean_lines")
    grown = Warehouse(spark, target, base=tables_dir, tables=DIMENSIONS)
    load_dimensions(clean, grown)
    countries, customers, products, times = [grown.read(name) for name in DIMENSIONS]
    one_per_code = products.groupBy("stockcode").agg(F.min("product_id").alias("product_id"))
    facts = loading.build_facts(clean, countries, customers, one_per_code, times)
    facts.write.parquet(f"{target}/corrected_facts")
    corrected = spark.read.parquet(f"{target}/corrected_facts")
    stored = read_table(spark, tables_dir, "sales_fact")
    corrections.replace_invoices(stored, corrected).write.parquet(grown.path("sales_fact"))
    corrections.correction_report(versions, stored, corrected).write.parquet(f"{target}/report")
    report = spark.read.parquet(f"{target}/report")
    corrections.unused_versions(versions, report).write.parquet(f"{target}/unused_versions")
    return report
