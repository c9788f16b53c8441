"""Dashboard figures over the stored warehouse, for one filter selection.

Every job takes the selection as keyword parameters (``country``, ``product``,
``date_from``, ``date_to``; ``None`` means no restriction) and reads only the four tables the
sales view needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import sales
from tillroll.operators.sales import Selection
from tillroll.sources.tables import read_table

# DuckDB SQL for the sales view with no selection; figures build on it.
SALES_VIEW_SQL = """
WITH sold_at AS (
    SELECT time_id, CAST(invoice_date AS DATE) AS invoice_date, CAST(year AS INTEGER) AS year,
           CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day
    FROM time_dimension
)
SELECT CAST(customer_id AS VARCHAR) AS customer_id, description AS product_description, unit_price, quantity,
       total_price, invoice_no, CAST(time_id AS VARCHAR) AS time_id, invoice_date, year, month, day, country
FROM country_dimension
INNER JOIN sales_fact USING (country_id)
INNER JOIN sold_at USING (time_id)
INNER JOIN product_dimension USING (product_id)
"""

_V = "WITH v AS (" + SALES_VIEW_SQL + ")\n"

FILTERED_SALES_SQL = SALES_VIEW_SQL

SALES_KPIS_SQL = _V + """
SELECT coalesce(sum(total_price), 0.0) AS total_sales, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers FROM v
"""

REVENUE_BY_COUNTRY_SQL = _V + "SELECT country, sum(total_price) AS revenue FROM v GROUP BY country"

COUNTRY_REVENUE_SHARE_SQL = _V + """
, c AS (SELECT country, sum(total_price) AS revenue FROM v GROUP BY country),
t AS (SELECT sum(revenue) AS total FROM c)
SELECT country, revenue, 100.0 * revenue / total AS share_pct, revenue < 0.05 * total AS small
FROM c, t WHERE total <> 0
"""

DAILY_SALES_TREND_SQL = _V + "SELECT invoice_date, sum(total_price) AS revenue FROM v GROUP BY invoice_date"

TOP_PRODUCTS_SQL = _V + """
, t AS (SELECT product_description, sum(total_price) AS total_price FROM v
        WHERE product_description IS NOT NULL GROUP BY product_description)
SELECT CAST(row_number() OVER (ORDER BY total_price DESC, product_description) AS INTEGER) AS rank,
       product_description, total_price
FROM t QUALIFY rank <= 10
"""

TOP_CUSTOMERS_SQL = _V + """
, t AS (SELECT customer_id, sum(total_price) AS total_price FROM v GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_price DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_price, CAST(round_even(CAST(total_price AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR AS total_price_text
FROM t QUALIFY rank <= 10
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = _V + """
, t AS (SELECT country, product_description, sum(total_price) AS total_price FROM v
        WHERE product_description IS NOT NULL GROUP BY country, product_description)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY total_price DESC, product_description) AS INTEGER) AS rank,
       product_description, total_price
FROM t QUALIFY rank <= 10
"""

MONTHLY_CUSTOMER_VALUE_SQL = _V + """
, m AS (SELECT date_trunc('month', invoice_date)::DATE AS month, customer_id, sum(total_price) AS spend
        FROM v GROUP BY ALL)
SELECT month, avg(spend) AS clv, count(*) AS active_customers FROM m GROUP BY month
"""

FIRST_PURCHASE_MONTH_SQL = _V + """
, f AS (SELECT customer_id, min(invoice_date) AS first_date FROM v GROUP BY customer_id)
SELECT customer_id, first_date, date_trunc('month', first_date)::DATE AS month,
       strftime(first_date, '%Y-%m') AS month_label FROM f
"""

NEW_CUSTOMER_SHARE_SQL = _V + """
, f AS (SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS month FROM v GROUP BY customer_id)
SELECT month, count(*) AS new_customers, 100.0 * count(*) / (SELECT count(*) FROM f) AS share_pct
FROM f GROUP BY month
"""

CLV_AND_NEW_SHARE_SQL = _V + """
, m AS (SELECT date_trunc('month', invoice_date)::DATE AS month, customer_id, sum(total_price) AS spend
        FROM v GROUP BY ALL),
clv AS (SELECT month, avg(spend) AS clv FROM m GROUP BY month),
f AS (SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS month FROM v GROUP BY customer_id),
share AS (SELECT month, 100.0 * count(*) / (SELECT count(*) FROM f) AS share_pct FROM f GROUP BY month)
SELECT clv.month, strftime(clv.month, '%Y-%m') AS month_label, clv, share_pct
FROM clv JOIN share ON clv.month = share.month
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = _V + """
SELECT date_trunc('month', invoice_date)::DATE AS month, country, sum(total_price) AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
FROM v GROUP BY ALL
"""

COHORT_ACTIVITY_SQL = _V + """
, m AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, sum(total_price) AS spend
        FROM v GROUP BY ALL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id)
SELECT c.cohort, m.month,
       CAST((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort) AS INTEGER) AS months_since,
       count(*) AS customers, sum(m.spend) AS revenue
FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY c.cohort, m.month
"""

CUSTOMER_MONTHLY_SPEND_SQL = _V + """
SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, sum(total_price) AS spend,
       count(DISTINCT invoice_no) AS orders, count(*) AS lines
FROM v GROUP BY ALL
"""

FILTER_CHOICES_SQL = _V + """
SELECT 'country' AS kind, country AS value, count(*) AS rows FROM v WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'product', product_description, count(*) FROM v WHERE product_description IS NOT NULL GROUP BY product_description
"""

DATE_BOUNDS_SQL = _V + "SELECT min(invoice_date) AS first_date, max(invoice_date) AS last_date FROM v"


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_view(
        read_table(spark, tables_dir, "sales_fact"),
        read_table(spark, tables_dir, "product_dimension"),
        read_table(spark, tables_dir, "time_dimension"),
        read_table(spark, tables_dir, "country_dimension"),
    )


def selected(
    spark: SparkSession,
    tables_dir: str,
    country: str | None = None,
    product: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    return sales.filter_sales(view(spark, tables_dir), Selection(country, product, date_from, date_to))


def sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat sales view: each stored fact row with product, date and country."""
    return view(spark, tables_dir)


def filtered_sales(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """The view rows of one selection (country, product description, inclusive date range)."""
    return selected(spark, tables_dir, **selection)


def sales_kpis(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Total revenue, distinct orders and distinct customers of the selection."""
    return sales.sales_kpis(selected(spark, tables_dir, **selection))


def revenue_by_country(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Revenue per country of sale (the country pie)."""
    return sales.revenue_by_country(selected(spark, tables_dir, **selection))


def country_revenue_share(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Each country's percent of revenue, flagging slices under five percent."""
    return sales.country_revenue_share(selected(spark, tables_dir, **selection))


def daily_sales_trend(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Revenue per sale date in date order (the trend line)."""
    return sales.daily_sales(selected(spark, tables_dir, **selection))


def top_products(spark: SparkSession, tables_dir: str, n: int = sales.TOP_N, **selection) -> DataFrame:
    """The n product descriptions with the highest revenue."""
    return sales.top_products(selected(spark, tables_dir, **selection), n)


def top_customers(spark: SparkSession, tables_dir: str, n: int = sales.TOP_N, **selection) -> DataFrame:
    """The n customers who spent most, with the spend as two-decimal text."""
    return sales.top_customers(selected(spark, tables_dir, **selection), n)


def top_products_by_country(spark: SparkSession, tables_dir: str, n: int = sales.TOP_N, **selection) -> DataFrame:
    """The n best-selling product descriptions within each country of sale."""
    return sales.top_products_by_country(selected(spark, tables_dir, **selection), n)


def monthly_customer_value(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Per month, the average spend of that month's active customers (the 'CLV' line)."""
    return sales.monthly_customer_value(selected(spark, tables_dir, **selection))


def first_purchase_month(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Each customer's first purchase date within the selection, and its month."""
    return sales.first_purchase_month(selected(spark, tables_dir, **selection))


def new_customer_share(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Per month, the percent of selected customers first buying in it (the 'retention rate')."""
    return sales.new_customer_share(selected(spark, tables_dir, **selection))


def clv_and_new_share(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Monthly customer value and new-customer share side by side."""
    return sales.clv_and_new_share(selected(spark, tables_dir, **selection))


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Revenue, orders and customers per month and country of sale."""
    return sales.monthly_revenue_by_country(selected(spark, tables_dir, **selection))


def cohort_activity(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Buyers and revenue per first-purchase cohort and month."""
    return sales.cohort_activity(selected(spark, tables_dir, **selection))


def customer_monthly_spend(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Spend, orders and lines per customer and month."""
    return sales.customer_monthly_spend(selected(spark, tables_dir, **selection))


def sales_detail_sorted(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """The selected rows with their position in text order of customer_id."""
    return sales.sales_detail_sorted(selected(spark, tables_dir, **selection))


def filter_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices of the country and product pickers, with row counts, over the unfiltered view."""
    return sales.filter_choices(view(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest sale date of the unfiltered view."""
    return sales.date_bounds(view(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Every dashboard figure for one selection in one run, as long rows (figure, key, value).

    The joined sales view is written to the shared folder once, and every figure reads the columns
    it needs from there.
    """
    path = f"{runtime.new_work_dir(spark, 'dashboard')}/sales_view"
    view(spark, tables_dir).write.parquet(path)
    view_rows = spark.read.parquet(path)
    sel = sales.filter_sales(view_rows, Selection(**selection))

    def long(df: DataFrame, figure: str, key, value) -> DataFrame:
        return df.select(
            F.lit(figure).alias("figure"),
            key.cast("string").alias("key"),
            value.cast("double").alias("value"),
        )

    kpis = sales.sales_kpis(sel)
    texts = sales.kpi_texts(kpis)
    bounds = sales.date_bounds(view_rows)
    parts = [
        long(texts, "total_sales_text", F.col("total_sales"), F.lit(None)),
        long(texts, "orders_text", F.col("orders"), F.lit(None)),
        long(texts, "customers_text", F.col("customers"), F.lit(None)),
        long(kpis, "total_sales", F.lit(None), F.col("total_sales")),
        long(kpis, "orders", F.lit(None), F.col("orders")),
        long(kpis, "customers", F.lit(None), F.col("customers")),
        long(bounds, "first_date", F.col("first_date"), F.lit(None)),
        long(bounds, "last_date", F.col("last_date"), F.lit(None)),
        long(sales.revenue_by_country(sel), "revenue_by_country", F.col("country"), F.col("revenue")),
        long(sales.country_revenue_share(sel), "country_share_pct", F.col("country"), F.col("share_pct")),
        long(sales.daily_sales(sel), "daily_revenue", F.col("invoice_date"), F.col("revenue")),
        long(sales.top_products(sel), "top_products", F.col("product_description"), F.col("total_price")),
        long(sales.top_customers(sel), "top_customers", F.col("customer_id"), F.col("total_price")),
        long(sales.monthly_customer_value(sel), "monthly_customer_value", F.col("month"), F.col("clv")),
        long(sales.new_customer_share(sel), "new_customer_share", F.col("month"), F.col("share_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
