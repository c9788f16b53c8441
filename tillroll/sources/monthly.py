"""The sales view stored by calendar month, so that a date selection reads only its months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.operators.sales import Selection, filter_sales

MONTH = "sale_month"


def _by_month(view: DataFrame) -> DataFrame:
    """The view with its month, whose rows are kept together in few files; a large month has several."""
    return view.withColumn(MONTH, dates.month_start(F.col("invoice_date"))).hint("rebalance", MONTH)


def store_months(view: DataFrame, target: str) -> None:
    """Store the sales view under ``target``, one folder per month; fails if something is stored there."""
    _by_month(view).write.partitionBy(MONTH).parquet(target)


def replace_months(view: DataFrame, target: str) -> None:
    """Store the months of ``view`` anew; the files of all other months stay untouched."""
    writer = _by_month(view).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(target)


def read_months(spark: SparkSession, target: str, view: DataFrame) -> DataFrame:
    """The stored rows with their month, in the columns of ``view``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in view.schema.fields if f.name != MONTH)
    return spark.read.schema(f"{fields}, {MONTH} date").parquet(target)


def select_sales(stored: DataFrame, selection: Selection) -> DataFrame:
    """The selected sales; only the months of the selection's dates are read."""
    if selection.date_from is not None:
        stored = stored.where(F.col(MONTH) >= F.lit(selection.date_from.replace(day=1)))
    if selection.date_to is not None:
        stored = stored.where(F.col(MONTH) <= F.lit(selection.date_to))
    return filter_sales(stored.drop(MONTH), selection)
