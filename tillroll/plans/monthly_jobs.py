"""Keeping the sales view by month, and bringing it up to date after a load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.functions import dates
from tillroll.operators.sales import sales_view
from tillroll.plans.warehouse_jobs import clean_and_load
from tillroll.sources import monthly
from tillroll.sources.store import Warehouse


def _view(wh: Warehouse) -> DataFrame:
    t = wh.read_all()
    return sales_view(t["sales_fact"], t["product_dimension"], t["time_dimension"], t["country_dimension"])


def refresh_months(wh: Warehouse, target: str, added: DataFrame) -> DataFrame:
    """Store anew the months under ``target`` that gained the fact rows ``added``; returns those months.

    Times are narrowed to these months first, so Spark can leave out the other facts early.
    """
    t = wh.read_all()
    month = dates.month_start(F.col("invoice_date")).alias(monthly.MONTH)
    changed = added.join(t["time_dimension"], "time_id").select(month).distinct().checkpoint()
    times = t["time_dimension"].withColumn(monthly.MONTH, month).join(changed, monthly.MONTH, "left_semi")
    view = sales_view(t["sales_fact"], t["product_dimension"], times.drop(monthly.MONTH), t["country_dimension"])
    monthly.replace_months(view, target)
    return changed


def store_sales_by_month(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Store the sales view by month, load ``invoice_lines``, and replace only the months that gained sales.

    ``target`` is a new folder for the stored months, by default one in the session's shared folder.
    The load goes into a copy of the warehouse.  One row per month: its rows before and after the load,
    its revenue after it, and whether it was stored anew.
    """
    runtime.ensure_checkpoint_dir(spark)
    work = runtime.new_work_dir(spark, "months")
    target = target or f"{work}/sales"
    wh = Warehouse(spark, f"{work}/warehouse", base=tables_dir)
    view = _view(wh)
    monthly.store_months(view, target)
    count = F.count(F.lit(1))
    before = monthly.read_months(spark, target, view).groupBy(monthly.MONTH).agg(count.alias("_before")).checkpoint()
    clean_and_load(spark, tables_dir, work, wh, as_of)
    changed = refresh_months(wh, target, Warehouse(spark, wh.root).read("sales_fact"))
    after = monthly.read_months(spark, target, view).groupBy(monthly.MONTH)
    after = after.agg(count.alias("rows_after"), F.sum("total_price").alias("revenue_after"))
    found = after.join(before, monthly.MONTH, "left").join(changed.withColumn("_new", F.lit(True)), monthly.MONTH, "left")
    return found.select(
        F.col(monthly.MONTH).alias("month"),
        F.coalesce("_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        F.col("revenue_after").cast("double").alias("revenue_after"),
        F.coalesce("_new", F.lit(False)).alias("replaced"),
    )
