"""Approximate figures over the warehouse and the raw lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import approx
from tillroll.operators.cleaning import CleaningRun
from tillroll.operators.slow_demand import month_after
from tillroll.plans.dashboard_jobs import selected, view
from tillroll.sources.tables import read_invoice_lines, read_table


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month and country of sale, from mergeable sketches."""
    return approx.approx_distinct_customers(
        read_table(spark, tables_dir, "sales_fact"),
        read_table(spark, tables_dir, "time_dimension"),
        read_table(spark, tables_dir, "country_dimension"),
    )


def distinct_customers_by_range(
    spark: SparkSession, tables_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Distinct customers per country for any range of dates, answered from stored daily summaries.

    By default the ranges run from the start of each month with sales to the end of the same or a later one.
    """
    path = f"{runtime.new_work_dir(spark, 'ranges')}/daily_customers"
    tables = [read_table(spark, tables_dir, t) for t in ("sales_fact", "time_dimension", "country_dimension")]
    approx.daily_customers(*tables).write.parquet(path)
    daily = spark.read.parquet(path)
    if ranges is None:
        # One row per calendar month, at any number of sales.
        months = sorted(r[0] for r in daily.select(F.trunc("date", "month")).distinct().collect())
        ranges = [(a, month_after(b) - dt.timedelta(days=1)) for i, a in enumerate(months) for b in months[i:]]
    return approx.customers_in_ranges(daily, ranges)


DISTINCT_CUSTOMERS_BY_RANGE_SQL = """
WITH sales AS (
  SELECT customer_id, country, CAST(invoice_date AS DATE) AS day
  FROM sales_fact JOIN time_dimension USING (time_id) JOIN country_dimension USING (country_id)
), months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month FROM sales),
ranges AS (
  SELECT a.month AS date_from, last_day(b.month) AS date_to FROM months a JOIN months b ON a.month <= b.month
)
SELECT date_from, date_to, CASE WHEN grouping(country) = 1 THEN 'All' ELSE country END AS country,
       count(DISTINCT customer_id) AS customers
FROM ranges JOIN sales ON day BETWEEN date_from AND date_to
GROUP BY GROUPING SETS ((date_from, date_to, country), (date_from, date_to))
"""


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and price fences from approximate quartiles (price over rows inside the quantity fence)."""
    run = CleaningRun(read_invoice_lines(spark, tables_dir))
    values = run.fence_input()
    q = approx.approx_fence(values, "Quantity")
    p = approx.approx_fence(values.where(q.admits(F.col("Quantity"))), "UnitPrice")
    return CleaningRun(run.raw, run.as_of, q, p).fences_frame()


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-revenue product descriptions of the sales view, with bounded memory per task."""
    return approx.top_descriptions(view(spark, tables_dir), n)


def sampled_sales_kpis(
    spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 42, **selection
) -> DataFrame:
    """Revenue and orders estimated from a seeded sample of whole invoices."""
    return approx.sampled_kpis(selected(spark, tables_dir, **selection), fraction, seed)
