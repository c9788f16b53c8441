"""Jobs for buyers and sellers of products: repaired facts, cross-selling, returns, demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import runtime
from tillroll.operators import articles, prices, products, slow_demand
from tillroll.operators.cleaning import CleaningRun
from tillroll.plans.cleaning_jobs import CLEANING_CHAIN_SQL
from tillroll.sources.tables import read_invoice_lines, read_table

REPAIR_SALES_FACT_SQL = """
WITH codes AS (
  SELECT product_id, min(product_id) OVER (PARTITION BY stockcode) AS first_id FROM product_dimension
), sales AS (
  SELECT f.customer_id, f.country_id, f.time_id, f.invoice_no, coalesce(c.first_id, f.product_id) AS product_id,
         f.quantity, CAST(f.total_price AS DECIMAL(18, 2)) AS total_price, count(*) AS copies
  FROM sales_fact f LEFT JOIN (SELECT DISTINCT * FROM codes) c ON c.product_id = f.product_id
  GROUP BY ALL
)
SELECT customer_id, country_id, time_id, invoice_no, product_id, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_price) AS DECIMAL(18, 2)) AS total_price, CAST(sum(copies - 1) AS BIGINT) AS copies_removed
FROM sales GROUP BY customer_id, country_id, time_id, invoice_no, product_id
"""

ALSO_BOUGHT_SQL = """
WITH baskets AS (
  SELECT DISTINCT invoice_no, stockcode FROM sales_fact JOIN product_dimension USING (product_id)
  WHERE invoice_no IS NOT NULL AND stockcode IS NOT NULL
), totals AS (SELECT stockcode, count(*) AS n FROM baskets GROUP BY stockcode),
shared AS (
  SELECT a.stockcode, b.stockcode AS other_code, count(*) AS invoices
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stockcode <> b.stockcode GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stockcode ORDER BY invoices DESC, other_code) AS INTEGER) AS rank
  FROM shared
)
SELECT r.stockcode, r.rank, r.other_code, r.invoices, 100.0 * r.invoices / a.n AS share_pct,
       (r.invoices / a.n) / (b.n / (SELECT count(DISTINCT invoice_no) FROM baskets)) AS lift
FROM ranked r JOIN totals a ON a.stockcode = r.stockcode JOIN totals b ON b.stockcode = r.other_code
WHERE r.rank <= 10
"""


def repair_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts without copies left by reruns and by codes with several product rows.

    Written as a table in the session's shared folder and read back.
    """
    path = f"{runtime.new_work_dir(spark, 'repair')}/sales_fact"
    fact, stored = read_table(spark, tables_dir, "sales_fact"), read_table(spark, tables_dir, "product_dimension")
    products.repaired_facts(fact, stored).write.parquet(path)
    return spark.read.parquet(path)


def also_bought(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each product code, the other codes most often on the same invoice, for cross-selling."""
    return products.also_bought(
        read_table(spark, tables_dir, "sales_fact"), read_table(spark, tables_dir, "product_dimension"), n
    )


def match_returns(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each returned line with the earlier sale it reverses: cleaning drops returns, so revenue is too high by these."""
    return products.match_returns(read_invoice_lines(spark, tables_dir), as_of or runtime.default_as_of())


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected units and revenue per product code for the twelve months after the last stored sale."""
    stored = read_table(spark, tables_dir, "product_dimension")
    repaired = products.repaired_facts(read_table(spark, tables_dir, "sales_fact"), stored)
    path = f"{runtime.new_work_dir(spark, 'demand')}/monthly_demand"
    products.monthly_demand(repaired, stored, read_table(spark, tables_dir, "time_dimension")).write.parquet(path)
    return products.demand_forecast(spark.read.parquet(path))


def slow_product_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's units of codes that sell only now and then, with past errors beside those of the yearly trend."""
    stored = read_table(spark, tables_dir, "product_dimension")
    repaired = products.repaired_facts(read_table(spark, tables_dir, "sales_fact"), stored)
    path = f"{runtime.new_work_dir(spark, 'slow-demand')}/daily_units"
    products.daily_units(repaired, stored, read_table(spark, tables_dir, "time_dimension")).write.parquet(path)
    return slow_demand.slow_forecast(spark.read.parquet(path))


def same_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes that stand for the same article because a code or description was typed differently."""
    return articles.same_articles(read_table(spark, tables_dir, "product_dimension"))


SAME_PRODUCT_CODES_SQL = """
WITH RECURSIVE texts AS (
  SELECT DISTINCT stockcode, lower(trim(description)) AS text, regexp_replace(description, '[^0-9]', '', 'g') AS digits
  FROM product_dimension WHERE stockcode IS NOT NULL
), links AS (
  SELECT DISTINCT a.stockcode AS a, b.stockcode AS b FROM texts a JOIN texts b
    ON a.digits = b.digits AND abs(length(a.text) - length(b.text)) <= 1 AND a.text <> '' AND b.text <> ''
   AND damerau_levenshtein(a.text, b.text) <= 1
  UNION
  SELECT a.stockcode, b.stockcode FROM texts a JOIN texts b ON lower(a.stockcode) = lower(b.stockcode)
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS stockcode, min(b) AS article, count(DISTINCT b) AS codes FROM reached GROUP BY a HAVING count(DISTINCT b) > 1
"""


def price_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Which price of each product code was in force from when to when, and what its sales brought."""
    return prices.price_periods(CleaningRun(read_invoice_lines(spark, tables_dir), as_of).clean())


def value_unpriced_lines(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """What lines without a usable price would have earned, since cleaning drops them although goods were sold."""
    as_of = as_of or runtime.default_as_of()
    return prices.unpriced_sales(read_invoice_lines(spark, tables_dir), price_history(spark, tables_dir, as_of), as_of)


_PERIODS_SQL = (
    CLEANING_CHAIN_SQL
    + """
, coded AS (SELECT *, CAST(InvoiceDate AS DATE) AS day FROM clean WHERE StockCode IS NOT NULL),
counted AS (SELECT StockCode, day, UnitPrice, count(*) AS n FROM coded GROUP BY ALL),
daily AS (
  SELECT StockCode, day, UnitPrice AS price FROM counted
  QUALIFY row_number() OVER (PARTITION BY StockCode, day ORDER BY n DESC, UnitPrice DESC) = 1
),
changes AS (
  SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY StockCode ORDER BY day)
),
periods AS (
  SELECT StockCode, price, day AS valid_from, lead(day) OVER (PARTITION BY StockCode ORDER BY day) AS valid_to FROM changes
)
"""
)

PRICE_HISTORY_SQL = (
    _PERIODS_SQL
    + """
SELECT p.StockCode AS stockcode, valid_from, valid_to, price AS unit_price, count(*) AS lines,
       sum(TotalPrice) AS revenue, sum(Quantity * price) AS full_revenue
FROM periods p JOIN coded c ON c.StockCode = p.StockCode AND c.day >= valid_from AND (valid_to IS NULL OR c.day < valid_to)
GROUP BY ALL
"""
)

VALUE_UNPRICED_LINES_SQL = (
    _PERIODS_SQL
    + """
, sold AS (
  SELECT row_id, StockCode, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
         END AS ts
  FROM raw WHERE Quantity > 0 AND StockCode IS NOT NULL AND NOT coalesce(UnitPrice > 0, false)
)
SELECT row_id, s.StockCode AS stockcode, Quantity AS quantity, price AS unit_price, Quantity * price AS value
FROM sold s LEFT JOIN periods p
  ON p.StockCode = s.StockCode AND CAST(ts AS DATE) >= valid_from AND (valid_to IS NULL OR CAST(ts AS DATE) < valid_to)
WHERE ts BETWEEN TIMESTAMP '2010-01-01' AND current_localtimestamp()
"""
)
