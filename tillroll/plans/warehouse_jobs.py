"""The loading job: clean lines into the star schema, dimensions first, then facts.

``load_in_place`` grows the caller's warehouse.  The other jobs show what a load gives: they keep
their new rows in a fresh folder beside the stored tables, which they only read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import loading
from tillroll.operators.cleaning import CleaningRun
from tillroll.plans.cleaning_jobs import CLEANING_CHAIN_SQL
from tillroll.sources.store import Warehouse
from tillroll.sources.tables import read_invoice_lines, read_table

DIMENSIONS = ("country_dimension", "customer_dimension", "product_dimension", "time_dimension")
LOAD_ORDER = (*DIMENSIONS, "sales_fact")

Describe = Callable[[DataFrame], DataFrame] | None

FACT_INTEGRITY_AUDIT_SQL = """
WITH g AS (
  SELECT customer_id, country_id, time_id, invoice_no, product_id, quantity, total_price, count(*) AS n
  FROM sales_fact GROUP BY ALL
), k AS (
  SELECT count(*) AS n FROM sales_fact GROUP BY customer_id, country_id, time_id, invoice_no, product_id
), multi AS (
  SELECT stockcode FROM product_dimension GROUP BY stockcode HAVING count(*) > 1
)
SELECT 'repeated_rows' AS check_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS count FROM g
UNION ALL SELECT 'repeated_keys', count(*) FROM k WHERE n > 1
UNION ALL SELECT 'missing_customer', count(*) FROM sales_fact f
  WHERE NOT EXISTS (SELECT 1 FROM customer_dimension d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'missing_country', count(*) FROM sales_fact f
  WHERE NOT EXISTS (SELECT 1 FROM country_dimension d WHERE d.country_id = f.country_id)
UNION ALL SELECT 'missing_product', count(*) FROM sales_fact f
  WHERE NOT EXISTS (SELECT 1 FROM product_dimension d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'missing_time', count(*) FROM sales_fact f
  WHERE NOT EXISTS (SELECT 1 FROM time_dimension d WHERE d.time_id = f.time_id)
UNION ALL SELECT 'code_fan_out', count(*) FROM sales_fact f
  WHERE f.product_id IN (SELECT product_id FROM product_dimension WHERE stockcode IN (SELECT stockcode FROM multi))
"""


def load_dimensions(clean: DataFrame, wh: Warehouse, grain: str = "stockcode", describe: Describe = None) -> dict[str, int]:
    """Append the clean lines' new countries, customers, products and times; returns rows appended per table.

    ``grain="variant"`` stores one product row per distinct (code, description, price), the fan-out load.
    ``describe`` completes the descriptions of new products if those of the lines are still as typed.
    """
    stored = {name: wh.read(name) for name in DIMENSIONS}
    # Countries and customers need only the first line of each pair.
    pairs = clean.groupBy("CustomerID", "Country").agg(F.min("row_id").alias("row_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        added = {"country_dimension": wh.append(loading.new_countries(pairs, stored["country_dimension"]), "country_dimension")}
        conflicts = loading.customer_country_conflicts(pairs, stored["customer_dimension"])
        wh.append(loading.unstored_conflicts(conflicts, wh.rejected_countries()), "customer_country_conflicts")
        added["customer_dimension"] = wh.append(
            loading.new_customers(pairs, wh.read("country_dimension"), stored["customer_dimension"]), "customer_dimension"
        )
    finally:
        pairs.unpersist()
    if grain == "variant":
        products = loading.new_product_variants(clean if describe is None else describe(clean), stored["product_dimension"])
    else:
        products = loading.new_products(clean, stored["product_dimension"], describe)
    added["product_dimension"] = wh.append(products, "product_dimension")
    added["time_dimension"] = wh.append(loading.new_times(clean, stored["time_dimension"]), "time_dimension")
    return added


def facts_of(clean: DataFrame, wh: Warehouse) -> DataFrame:
    """The clean lines as fact rows, with the ids that the warehouse holds by now."""
    return loading.build_facts(clean, *[wh.read(name) for name in DIMENSIONS])


def load_clean_lines(
    clean: DataFrame, wh: Warehouse, grain: str = "stockcode", describe: Describe = None
) -> dict[str, int]:
    """Load clean lines into ``wh``: country, customer, product and time dimensions, then facts.

    Stored rows are never changed.  Dimensions are read back after their writes so facts see
    the committed ids; only fact rows whose five keys are not stored are appended.  Returns rows
    appended per table.  Any error fails the load.
    """
    added = load_dimensions(clean, wh, grain, describe)
    sold = clean.select(F.col("InvoiceDate").alias("invoice_date")).distinct()
    times = wh.read("time_dimension").join(sold, "invoice_date", "left_semi")
    added["sales_fact"] = wh.append(loading.unstored_facts(facts_of(clean, wh), wh.read("sales_fact"), times), "sales_fact")
    return added


def stage_clean_lines(spark: SparkSession, tables_dir: str, work: str, as_of: dt.datetime | None) -> DataFrame:
    """Clean ``invoice_lines`` once, write the result under ``work`` and read it back."""
    path = f"{work}/clean_invoice_lines"
    CleaningRun(read_invoice_lines(spark, tables_dir), as_of).clean().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_and_load(spark: SparkSession, tables_dir: str, work: str, wh: Warehouse, as_of: dt.datetime | None) -> dict[str, int]:
    """Load the clean lines of ``invoice_lines`` into ``wh``, keeping them under ``work`` meanwhile."""
    clean, describe = stage_lines_to_load(spark, tables_dir, work, as_of)
    return load_clean_lines(clean, wh, describe=describe)


def stage_lines_to_load(spark: SparkSession, tables_dir: str, work: str, as_of: dt.datetime | None):
    """Like :func:`stage_clean_lines`, with only what a load needs, and what completes new products' descriptions."""
    run = CleaningRun(read_invoice_lines(spark, tables_dir), as_of)
    path = f"{work}/lines_to_load"
    run.lines_to_load().write.parquet(path)
    return spark.read.parquet(path), run.describe


def _prepared(spark: SparkSession, tables_dir: str, as_of, label: str, tables=DIMENSIONS):
    work = runtime.new_work_dir(spark, label)
    clean = stage_clean_lines(spark, tables_dir, work, as_of)
    return clean, Warehouse(spark, f"{work}/warehouse", base=tables_dir, tables=tables)


def load_warehouse(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """What a load of ``invoice_lines`` would add to each stored table, which all stay as they are."""
    with runtime.passing_work_dir(spark, "rehearsal") as work:
        added = clean_and_load(spark, tables_dir, work, Warehouse(spark, f"{work}/warehouse", base=tables_dir), as_of)
    return spark.createDataFrame([(t, added[t]) for t in LOAD_ORDER], "table_name string, rows_added bigint")


def load_in_place(spark: SparkSession, tables_dir: str, target: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean ``invoice_lines`` and append what is new to the warehouse tables in the folder ``target``.

    A missing table is created.  Returns the rows before, added and after per table; a second run
    adds nothing.  No intermediate data stays behind.
    """
    wh = Warehouse(spark, target)
    before = {name: wh.read(name).count() for name in LOAD_ORDER}
    with runtime.passing_work_dir(spark, "load") as work:
        added = clean_and_load(spark, tables_dir, work, wh, as_of)
    return spark.createDataFrame(
        [(name, before[name], added[name], wh.read(name).count()) for name in LOAD_ORDER],
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
    )


def country_dimension_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The country dimension after appending the countries first seen in the clean lines."""
    clean, wh = _prepared(spark, tables_dir, as_of, "countries", ["country_dimension"])
    wh.append(loading.new_countries(clean, wh.read("country_dimension")), "country_dimension")
    return wh.read("country_dimension")


def customer_dimension_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The customer dimension after appending new customers with their first line's country."""
    clean, wh = _prepared(spark, tables_dir, as_of, "customers", ["country_dimension", "customer_dimension"])
    wh.append(loading.new_countries(clean, wh.read("country_dimension")), "country_dimension")
    stored = wh.read("customer_dimension")
    wh.append(loading.customer_country_conflicts(clean, stored), "customer_country_conflicts")
    wh.append(loading.new_customers(clean, wh.read("country_dimension"), stored), "customer_dimension")
    return wh.read("customer_dimension")


def customer_country_conflicts(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """New customers' second and later (customer, country) pairs, rejected by the unique customer key."""
    clean = CleaningRun(read_invoice_lines(spark, tables_dir), as_of).clean()
    return loading.customer_country_conflicts(clean, read_table(spark, tables_dir, "customer_dimension"))


def product_dimension_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The product dimension after appending one row per new stock code."""
    clean, wh = _prepared(spark, tables_dir, as_of, "products", ["product_dimension"])
    wh.append(loading.new_products(clean, wh.read("product_dimension")), "product_dimension")
    return wh.read("product_dimension")


def product_variant_dimension_load(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """The product dimension after the variant-grain load (one row per code, description and price)."""
    clean, wh = _prepared(spark, tables_dir, as_of, "variants", ["product_dimension"])
    wh.append(loading.new_product_variants(clean, wh.read("product_dimension")), "product_dimension")
    return wh.read("product_dimension")


def time_dimension_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The time dimension after appending the new sale timestamps."""
    clean, wh = _prepared(spark, tables_dir, as_of, "times", ["time_dimension"])
    wh.append(loading.new_times(clean, wh.read("time_dimension")), "time_dimension")
    return wh.read("time_dimension")


def surrogate_keys(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Ids the product load gives new stock codes: stored maximum + rank of first appearance."""
    clean = CleaningRun(read_invoice_lines(spark, tables_dir), as_of).clean()
    return loading.new_products(clean, read_table(spark, tables_dir, "product_dimension")).select(
        "stockcode", "product_id"
    )


def _built(spark: SparkSession, tables_dir: str, as_of, label: str):
    work = runtime.new_work_dir(spark, label)
    clean, describe = stage_lines_to_load(spark, tables_dir, work, as_of)
    wh = Warehouse(spark, f"{work}/warehouse", base=tables_dir, tables=DIMENSIONS)
    load_dimensions(clean, wh, describe=describe)
    return clean, wh, facts_of(clean, wh)


def sales_fact_build(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fact rows built from the clean lines with the dimensions as loaded (before the stored-key check)."""
    return _built(spark, tables_dir, as_of, "facts")[2]


def fact_revenue_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per invoice: rounded clean-line revenue against the built fact rows, and the variant fan-out."""
    clean, wh, facts = _built(spark, tables_dir, as_of, "reconcile")
    return loading.revenue_reconciliation(clean, wh.read("customer_dimension"), facts)


def fact_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, repeated keys, dangling ids and fan-out codes of the stored fact table."""
    t = {name: read_table(spark, tables_dir, name) for name in LOAD_ORDER}
    return loading.fact_integrity(
        t["sales_fact"], t["customer_dimension"], t["country_dimension"], t["product_dimension"], t["time_dimension"]
    )


SURROGATE_KEYS_SQL = (
    CLEANING_CHAIN_SQL
    + """
, firsts AS (SELECT StockCode, min(row_id) AS first_row FROM clean WHERE StockCode IS NOT NULL GROUP BY StockCode),
new_codes AS (SELECT * FROM firsts WHERE StockCode NOT IN (SELECT stockcode FROM product_dimension))
SELECT StockCode AS stockcode,
       coalesce((SELECT max(product_id) FROM product_dimension), 0) + row_number() OVER (ORDER BY first_row) AS product_id
FROM new_codes
"""
)

CUSTOMER_COUNTRY_CONFLICTS_SQL = (
    CLEANING_CHAIN_SQL
    + """
, pairs AS (SELECT CustomerID, Country, min(row_id) AS first_row_id FROM clean GROUP BY CustomerID, Country),
new_pairs AS (SELECT * FROM pairs WHERE CustomerID NOT IN (SELECT customer_id FROM customer_dimension)),
kept_row AS (SELECT CustomerID, min(first_row_id) AS first_row_id FROM new_pairs GROUP BY CustomerID),
kept AS (SELECT p.CustomerID, p.Country AS kept_country, p.first_row_id AS kept_first
         FROM new_pairs p JOIN kept_row k ON p.CustomerID = k.CustomerID AND p.first_row_id = k.first_row_id)
SELECT p.CustomerID AS customer_id, p.Country AS country, p.first_row_id, k.kept_country,
       'duplicate customer_id' AS reason
FROM new_pairs p JOIN kept k ON p.CustomerID = k.CustomerID
WHERE p.first_row_id <> k.kept_first
"""
)


# After the dimension loads every clean customer, country, timestamp and code is stored, so a
# line reaches the facts when its Country and StockCode are present, once per product row of
# its code (stored codes keep their rows; a new code gets one).
FACT_REVENUE_RECONCILIATION_SQL = (
    CLEANING_CHAIN_SQL
    + """
, code_rows AS (SELECT stockcode, count(*) AS n FROM product_dimension GROUP BY stockcode),
lines AS (
  SELECT c.InvoiceNo, c.Country IS NOT NULL AND c.StockCode IS NOT NULL AS reaches_facts,
         CAST(round_even(c.Quantity * c.UnitPrice * 100, 0) AS BIGINT) AS cents, coalesce(r.n, 1) AS n
  FROM clean c LEFT JOIN code_rows r ON c.StockCode = r.stockcode
  WHERE c.InvoiceNo IS NOT NULL
), per_invoice AS (
  SELECT InvoiceNo AS invoice_no, sum(cents) AS line_cents,
         coalesce(sum(CASE WHEN reaches_facts THEN cents * n END), 0) AS fact_cents,
         sum(CASE WHEN reaches_facts THEN n ELSE 0 END) - count(*) AS fan_out
  FROM lines GROUP BY InvoiceNo
)
SELECT invoice_no, CAST(line_cents AS DECIMAL(18,2)) / 100 AS line_total,
       CAST(fact_cents AS DECIMAL(18,2)) / 100 AS fact_total, fan_out, line_cents = fact_cents AS ok
FROM per_invoice
"""
)


# The dimension loads with this engine's id assignment: countries and products ranked by
# their first clean line, product variants by the first line of each (code, description,
# price), timestamps in time order.
_NEW_COUNTRIES_SQL = """
, seen_countries AS (SELECT Country, min(row_id) AS first_row FROM clean WHERE Country IS NOT NULL GROUP BY Country),
countries_after AS (
  SELECT country_id, country FROM country_dimension
  UNION ALL
  SELECT coalesce((SELECT max(country_id) FROM country_dimension), 0) + row_number() OVER (ORDER BY first_row),
         Country
  FROM seen_countries WHERE Country NOT IN (SELECT country FROM country_dimension)
)
"""

COUNTRY_DIMENSION_LOAD_SQL = CLEANING_CHAIN_SQL + _NEW_COUNTRIES_SQL + "SELECT country_id, country FROM countries_after"

CUSTOMER_DIMENSION_LOAD_SQL = (
    CLEANING_CHAIN_SQL
    + _NEW_COUNTRIES_SQL
    + """
, first_rows AS (SELECT CustomerID, min(row_id) AS r FROM clean GROUP BY CustomerID),
new_customers AS (
  SELECT f.CustomerID, c.Country FROM first_rows f JOIN clean c ON c.row_id = f.r
  WHERE f.CustomerID NOT IN (SELECT customer_id FROM customer_dimension)
)
SELECT customer_id, country_id FROM customer_dimension
UNION ALL
SELECT n.CustomerID, k.country_id FROM new_customers n LEFT JOIN countries_after k ON n.Country = k.country
"""
)

PRODUCT_DIMENSION_LOAD_SQL = (
    CLEANING_CHAIN_SQL
    + """
, first_rows AS (SELECT StockCode, min(row_id) AS r FROM clean WHERE StockCode IS NOT NULL GROUP BY StockCode),
new_products AS (
  SELECT f.StockCode, f.r, c.Description, c.UnitPrice FROM first_rows f JOIN clean c ON c.row_id = f.r
  WHERE f.StockCode NOT IN (SELECT stockcode FROM product_dimension)
)
SELECT product_id, stockcode, description, unit_price FROM product_dimension
UNION ALL
SELECT coalesce((SELECT max(product_id) FROM product_dimension), 0) + row_number() OVER (ORDER BY r),
       StockCode, Description, UnitPrice
FROM new_products
"""
)

PRODUCT_VARIANT_DIMENSION_LOAD_SQL = (
    CLEANING_CHAIN_SQL
    + """
, triples AS (
  SELECT StockCode, Description, UnitPrice, min(row_id) AS r FROM clean WHERE StockCode IS NOT NULL
  GROUP BY StockCode, Description, UnitPrice
)
SELECT product_id, stockcode, description, unit_price FROM product_dimension
UNION ALL
SELECT coalesce((SELECT max(product_id) FROM product_dimension), 0) + row_number() OVER (ORDER BY r),
       StockCode, Description, UnitPrice
FROM triples WHERE StockCode NOT IN (SELECT stockcode FROM product_dimension)
"""
)

TIME_DIMENSION_LOAD_SQL = (
    CLEANING_CHAIN_SQL
    + """
, new_times AS (
  SELECT DISTINCT InvoiceDate FROM clean WHERE InvoiceDate NOT IN (SELECT invoice_date FROM time_dimension)
)
SELECT time_id, invoice_date, year, month, day FROM time_dimension
UNION ALL
SELECT coalesce((SELECT max(time_id) FROM time_dimension), 0) + row_number() OVER (ORDER BY InvoiceDate),
       InvoiceDate, CAST(year(InvoiceDate) AS INTEGER), CAST(month(InvoiceDate) AS INTEGER),
       CAST(day(InvoiceDate) AS INTEGER)
FROM new_times
"""
)

_LOADED_DIMENSIONS_SQL = (
    _NEW_COUNTRIES_SQL
    + """
, product_firsts AS (SELECT StockCode, min(row_id) AS r FROM clean WHERE StockCode IS NOT NULL GROUP BY StockCode),
products_after AS (
  SELECT product_id, stockcode FROM product_dimension
  UNION ALL
  SELECT coalesce((SELECT max(product_id) FROM product_dimension), 0) + row_number() OVER (ORDER BY r), StockCode
  FROM product_firsts WHERE StockCode NOT IN (SELECT stockcode FROM product_dimension)
),
new_time_values AS (
  SELECT DISTINCT InvoiceDate FROM clean WHERE InvoiceDate NOT IN (SELECT invoice_date FROM time_dimension)
),
times_after AS (
  SELECT time_id, invoice_date FROM time_dimension
  UNION ALL
  SELECT coalesce((SELECT max(time_id) FROM time_dimension), 0) + row_number() OVER (ORDER BY InvoiceDate), InvoiceDate
  FROM new_time_values
),
built AS (
  SELECT c.CustomerID AS customer_id, k.country_id, t.time_id, c.InvoiceNo AS invoice_no, p.product_id,
         sum(c.Quantity) AS quantity,
         CAST(sum(CAST(round_even(c.Quantity * c.UnitPrice * 100, 0) AS BIGINT)) AS DECIMAL(18,2)) / 100 AS total_price
  FROM clean c
  JOIN countries_after k ON c.Country = k.country
  JOIN products_after p ON c.StockCode = p.stockcode
  JOIN times_after t ON c.InvoiceDate = t.invoice_date
  WHERE c.InvoiceNo IS NOT NULL
  GROUP BY c.CustomerID, k.country_id, t.time_id, c.InvoiceNo, p.product_id
)
"""
)

SALES_FACT_BUILD_SQL = CLEANING_CHAIN_SQL + _LOADED_DIMENSIONS_SQL + "SELECT * FROM built"

LOAD_WAREHOUSE_SQL = (
    CLEANING_CHAIN_SQL
    + _LOADED_DIMENSIONS_SQL
    + """
SELECT 'country_dimension' AS table_name,
       (SELECT count(*) FROM countries_after) - (SELECT count(*) FROM country_dimension) AS rows_added
UNION ALL SELECT 'customer_dimension',
       (SELECT count(DISTINCT CustomerID) FROM clean WHERE CustomerID NOT IN (SELECT customer_id FROM customer_dimension))
UNION ALL SELECT 'product_dimension', (SELECT count(*) FROM products_after) - (SELECT count(*) FROM product_dimension)
UNION ALL SELECT 'time_dimension', (SELECT count(*) FROM new_time_values)
UNION ALL SELECT 'sales_fact', (
  SELECT count(*) FROM built b WHERE NOT EXISTS (
    SELECT 1 FROM sales_fact s WHERE s.customer_id = b.customer_id AND s.country_id = b.country_id
      AND s.time_id = b.time_id AND s.invoice_no = b.invoice_no AND s.product_id = b.product_id))
"""
)
