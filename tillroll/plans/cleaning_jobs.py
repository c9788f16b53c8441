"""The cleaning job and the reports built on it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.functions import dates, text
from tillroll.operators.cleaning import CleaningRun, fill_descriptions, keyed_lines
from tillroll.sources.tables import read_invoice_lines, read_table

# DuckDB SQL of the cleaning chain over a view ``invoice_lines``; ``final`` holds the
# clean lines before the derived columns.  The as-of bound is the current local time.
CLEANING_CHAIN_SQL = r"""
WITH raw AS (
  SELECT row_id, file_name, sheet_row, InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID,
         Country
  FROM invoice_lines
),
keyed AS (
  SELECT row_id, file_name, sheet_row, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, Country
  FROM raw
  WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
    AND regexp_replace(InvoiceDate, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
),
donors AS (
  SELECT StockCode, arg_min(Description, row_id) AS donor
  FROM keyed WHERE Description IS NOT NULL AND StockCode IS NOT NULL
  GROUP BY StockCode
),
filled AS (
  SELECT k.row_id, k.file_name, k.sheet_row, k.InvoiceNo, k.StockCode,
         coalesce(k.Description, d.donor, 'Unknown Product') AS Description,
         k.Quantity, k.InvoiceDate, k.UnitPrice, k.CustomerID, k.Country
  FROM keyed k LEFT JOIN donors d ON k.StockCode = d.StockCode
),
positive AS (SELECT * FROM filled WHERE Quantity > 0 AND UnitPrice > 0),
qfence AS (
  SELECT quantile_cont(Quantity, 0.25) AS q1, quantile_cont(Quantity, 0.75) AS q3 FROM positive
),
in_qfence AS (
  SELECT p.* FROM positive p, qfence f
  WHERE p.Quantity BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
pfence AS (
  SELECT quantile_cont(UnitPrice, 0.25) AS q1, quantile_cont(UnitPrice, 0.75) AS q3 FROM in_qfence
),
in_pfence AS (
  SELECT p.* FROM in_qfence p, pfence f
  WHERE p.UnitPrice BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
parsed AS (
  SELECT row_id, file_name, sheet_row, InvoiceNo, StockCode,
         array_to_string(list_transform(
           regexp_extract_all(
             regexp_replace(Description, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
             '\p{L}+|\P{L}+'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS Description,
         Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
         END AS InvoiceDate,
         UnitPrice, CustomerID, Country
  FROM in_pfence
),
dated AS (
  SELECT * FROM parsed
  WHERE InvoiceDate BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND current_localtimestamp()
),
distinct_lines AS (
  SELECT min(row_id) AS row_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM dated
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
),
final AS (
  SELECT * FROM distinct_lines
  QUALIFY row_number() OVER (PARTITION BY CustomerID, InvoiceDate, StockCode ORDER BY row_id) = 1
),
clean AS (
  SELECT row_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         Quantity * UnitPrice AS TotalPrice,
         CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear,
         CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth,
         CAST(day(InvoiceDate) AS INTEGER) AS InvoiceDay,
         CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
         CAST(weekofyear(InvoiceDate) AS INTEGER) AS WeekOfYear,
         CASE WHEN Quantity * UnitPrice > 0 AND Quantity * UnitPrice <= 50 THEN 'Small'
              WHEN Quantity * UnitPrice > 50 AND Quantity * UnitPrice <= 500 THEN 'Medium'
              WHEN Quantity * UnitPrice > 500 THEN 'Large' END AS OrderSize
  FROM final
)
"""

CLEAN_INVOICE_LINES_SQL = CLEANING_CHAIN_SQL + "SELECT * FROM clean"

IQR_FENCES_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT 'Quantity' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qfence
UNION ALL
SELECT 'UnitPrice', q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM pfence
"""
)

CLEANING_FUNNEL_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT 'raw' AS stage, (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 'missing_keys', (SELECT count(*) FROM keyed)
UNION ALL SELECT 'positive_values', (SELECT count(*) FROM positive)
UNION ALL SELECT 'quantity_fence', (SELECT count(*) FROM in_qfence)
UNION ALL SELECT 'price_fence', (SELECT count(*) FROM in_pfence)
UNION ALL SELECT 'valid_dates', (SELECT count(*) FROM parsed WHERE InvoiceDate IS NOT NULL)
UNION ALL SELECT 'date_window', (SELECT count(*) FROM dated)
UNION ALL SELECT 'identical_rows', (SELECT count(*) FROM distinct_lines)
UNION ALL SELECT 'key_dedup', (SELECT count(*) FROM final)
"""
)

ORDER_SIZE_MIX_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT OrderSize AS order_size, count(*) AS lines, sum(TotalPrice) AS revenue FROM clean GROUP BY OrderSize
"""
)

CLEAN_LINES_BY_WEEK_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT InvoiceYear, WeekOfYear, DayOfWeek, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       sum(TotalPrice) AS revenue
FROM clean GROUP BY InvoiceYear, WeekOfYear, DayOfWeek
"""
)

MULTI_PRICE_CODES_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT StockCode AS stockcode, count(DISTINCT UnitPrice) AS prices, count(DISTINCT Description) AS descriptions,
       min(UnitPrice) AS min_price, max(UnitPrice) AS max_price, count(*) AS lines
FROM clean WHERE StockCode IS NOT NULL
GROUP BY StockCode
HAVING count(DISTINCT UnitPrice) > 1 OR count(DISTINCT Description) > 1
"""
)

MULTI_COUNTRY_CUSTOMERS_SQL = (
    CLEANING_CHAIN_SQL
    + """
, pairs AS (
  SELECT CustomerID, Country, count(*) AS lines, min(row_id) AS first_row_id FROM clean GROUP BY CustomerID, Country
), per_customer AS (
  SELECT CustomerID, count(*) AS countries, min(first_row_id) AS first_row FROM pairs GROUP BY CustomerID
)
SELECT p.CustomerID AS customer_id, p.Country AS country, p.lines, p.first_row_id,
       p.first_row_id = c.first_row AS is_first
FROM pairs p JOIN per_customer c ON p.CustomerID = c.CustomerID
WHERE c.countries >= 2
"""
)

DESCRIPTION_FILL_SQL = CLEANING_CHAIN_SQL + "SELECT row_id, Description FROM filled"

UNKNOWN_PRODUCT_CODES_SQL = (
    CLEANING_CHAIN_SQL
    + """
SELECT StockCode AS stockcode, count(*) AS lines FROM keyed
WHERE StockCode IS NOT NULL GROUP BY StockCode HAVING count(Description) = 0
"""
)

INVOICE_DATE_PARSING_SQL = r"""
WITH parsed AS (
  SELECT row_id,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(InvoiceDate, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
         END AS invoice_ts
  FROM invoice_lines
)
SELECT row_id, invoice_ts,
       coalesce(invoice_ts BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND current_localtimestamp(), false) AS in_window
FROM parsed
"""

DESCRIPTION_TITLE_CASE_SQL = r"""
SELECT row_id,
       array_to_string(list_transform(
         regexp_extract_all(
           regexp_replace(Description, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
           '\p{L}+|\P{L}+'),
         lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS description
FROM invoice_lines WHERE Description IS NOT NULL
"""

RESENT_INVOICE_LINES_SQL = (
    CLEANING_CHAIN_SQL
    + """
, stored AS (SELECT invoice_no, count(*) AS stored_rows FROM sales_fact GROUP BY invoice_no)
SELECT c.row_id, c.InvoiceNo, s.stored_rows FROM clean c JOIN stored s ON c.InvoiceNo = s.invoice_no
"""
)


@dataclass(frozen=True)
class CleaningOutput:
    """Where one run of the cleaning job wrote its tables."""

    clean_path: str
    rejected_path: str
    funnel_path: str


def run_cleaning_job(raw: DataFrame, out_dir: str, as_of: dt.datetime | None = None) -> CleaningOutput:
    """Clean ``raw`` and write the clean lines, the rejected lines and the funnel under ``out_dir``.

    Each table replaces earlier output.  The candidate lines feed both the clean table and the
    dedup trace, so they are persisted for the duration of the job.  Any error fails the run,
    and so does a funnel that does not end at the clean row count.
    """
    spark = raw.sparkSession
    run = CleaningRun(raw, as_of)
    candidates = run.candidates(carry=("file_name", "sheet_row")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = CleaningOutput(f"{out_dir}/clean_invoice_lines", f"{out_dir}/rejected_lines", f"{out_dir}/cleaning_funnel")
        clean = run.clean(candidates)
        clean.write.mode("overwrite").parquet(out.clean_path)
        run.rejected(candidates).write.mode("overwrite").parquet(out.rejected_path)
        funnel = run.funnel(spark.read.parquet(out.rejected_path))
        funnel.write.mode("overwrite").parquet(out.funnel_path)
        final = {r["stage"]: r["rows"] for r in spark.read.parquet(out.funnel_path).collect()}["key_dedup"]
        written = spark.read.parquet(out.clean_path).count()
        if final != written:
            raise RuntimeError(f"cleaning funnel ends at {final} rows but {written} clean lines were written")
        return out
    finally:
        candidates.unpersist()


def _run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None) -> CleaningRun:
    return CleaningRun(read_invoice_lines(spark, tables_dir), as_of)


def clean_invoice_lines(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The whole cleaning job over ``invoice_lines``: writes clean lines, rejects and funnel, returns the clean lines."""
    out = run_cleaning_job(read_invoice_lines(spark, tables_dir), runtime.new_work_dir(spark, "clean"), as_of)
    return spark.read.parquet(out.clean_path)


def clean_lines(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The clean lines as a lazy plan, for jobs that consume them without a written copy."""
    return _run(spark, tables_dir, as_of).clean()


def iqr_fences(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The exact quantity and price fences of the cleaning job (price fence over rows inside the quantity fence)."""
    return _run(spark, tables_dir, as_of).fences_frame()


def cleaning_funnel(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows left after each cleaning stage, from ``raw`` to ``key_dedup``."""
    return _run(spark, tables_dir, as_of).funnel()


def rejected_lines(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Quarantine: every dropped raw line with the stage that dropped it and where to find it."""
    return _run(spark, tables_dir, as_of).rejected()


def duplicate_line_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Lines removed by the identical-row and the sale-key rule, with the line each one lost to."""
    rules = F.when(F.col("reason") == "identical_rows", "identical").otherwise("key")
    return _run(spark, tables_dir, as_of).dedup_losses().select("row_id", rules.alias("rule"), "kept_row_id")


def description_title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null description, outer white space removed and title-cased."""
    raw = read_invoice_lines(spark, tables_dir)
    return raw.where(F.col("Description").isNotNull()).select(
        "row_id", text.normalize_description(F.col("Description")).alias("description")
    )


def invoice_date_parsing(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each raw line's date text parsed strictly, and whether it lies in the accepted window."""
    as_of = as_of or runtime.default_as_of()
    ts = dates.parse_invoice_ts(F.col("InvoiceDate"))
    return read_invoice_lines(spark, tables_dir).select(
        "row_id", ts.alias("invoice_ts"), dates.in_window(ts, as_of).alias("in_window")
    )


def description_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions after the fill step, for every line with a customer and a date."""
    keyed = keyed_lines(read_invoice_lines(spark, tables_dir))
    return fill_descriptions(keyed).select("row_id", "Description")


def unknown_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes none of whose keyed lines has a description (all fall back to the default)."""
    keyed = keyed_lines(read_invoice_lines(spark, tables_dir))
    return (
        keyed.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("Description").alias("_described"))
        .where(F.col("_described") == 0)
        .select(F.col("StockCode").alias("stockcode"), "lines")
    )


def order_size_mix(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean lines and line revenue per order size class."""
    return (
        clean_lines(spark, tables_dir, as_of)
        .groupBy(F.col("OrderSize").alias("order_size"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("TotalPrice").alias("revenue"))
    )


def clean_lines_by_week(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Lines, invoices and revenue per calendar year, ISO week and weekday of the clean lines."""
    return (
        clean_lines(spark, tables_dir, as_of)
        .groupBy("InvoiceYear", "WeekOfYear", "DayOfWeek")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.sum("TotalPrice").alias("revenue"),
        )
    )


def multi_price_codes(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stock codes sold at several prices or under several (title-cased) descriptions."""
    return (
        clean_lines(spark, tables_dir, as_of)
        .where(F.col("StockCode").isNotNull())
        .groupBy(F.col("StockCode").alias("stockcode"))
        .agg(
            F.count_distinct("UnitPrice").alias("prices"),
            F.count_distinct("Description").alias("descriptions"),
            F.min("UnitPrice").alias("min_price"),
            F.max("UnitPrice").alias("max_price"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where((F.col("prices") > 1) | (F.col("descriptions") > 1))
    )


def customer_country_pairs(clean: DataFrame) -> DataFrame:
    """Per (customer, country) pair of the clean lines: lines and first row_id; NULL country is a value."""
    return clean.groupBy("CustomerID", "Country").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id")
    )


def multi_country_customers(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Customers whose clean lines name two or more countries, one row per pair."""
    pairs = customer_country_pairs(clean_lines(spark, tables_dir, as_of))
    per_customer = (
        pairs.groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("_countries"), F.min("first_row_id").alias("_first_row"))
        .where(F.col("_countries") >= 2)
    )
    return pairs.join(per_customer, "CustomerID").select(
        F.col("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"),
        "lines",
        "first_row_id",
        (F.col("first_row_id") == F.col("_first_row")).alias("is_first"),
    )


def resent_invoice_lines(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Clean lines of invoices the warehouse already holds, with how many fact rows each has."""
    stored = (
        read_table(spark, tables_dir, "sales_fact")
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    clean = clean_lines(spark, tables_dir, as_of)
    return clean.join(stored, clean["InvoiceNo"] == stored["invoice_no"]).select("row_id", "InvoiceNo", "stored_rows")


REJECTED_LINES_SQL = (
    CLEANING_CHAIN_SQL
    + """
, traced AS (
  SELECT r.row_id, r.file_name, r.sheet_row,
         CASE WHEN k.row_id IS NULL THEN 'missing_keys'
              WHEN p.row_id IS NULL THEN 'positive_values'
              WHEN q.row_id IS NULL THEN 'quantity_fence'
              WHEN pf.row_id IS NULL THEN 'price_fence'
              WHEN pa.InvoiceDate IS NULL THEN 'valid_dates'
              WHEN d.row_id IS NULL THEN 'date_window'
              WHEN dl.row_id IS NULL THEN 'identical_rows'
              WHEN f.row_id IS NULL THEN 'key_dedup' END AS reason
  FROM raw r
  LEFT JOIN keyed k ON r.row_id = k.row_id
  LEFT JOIN positive p ON r.row_id = p.row_id
  LEFT JOIN in_qfence q ON r.row_id = q.row_id
  LEFT JOIN in_pfence pf ON r.row_id = pf.row_id
  LEFT JOIN parsed pa ON r.row_id = pa.row_id
  LEFT JOIN dated d ON r.row_id = d.row_id
  LEFT JOIN distinct_lines dl ON r.row_id = dl.row_id
  LEFT JOIN final f ON r.row_id = f.row_id
)
SELECT row_id, file_name, sheet_row, reason FROM traced WHERE reason IS NOT NULL
"""
)

DUPLICATE_LINE_REPORT_SQL = (
    CLEANING_CHAIN_SQL
    + """
, ident AS (
  SELECT row_id, 'identical' AS rule,
         min(row_id) OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                                        CustomerID, Country) AS kept_row_id
  FROM dated
), same_key AS (
  SELECT row_id, 'key' AS rule, min(row_id) OVER (PARTITION BY CustomerID, InvoiceDate, StockCode) AS kept_row_id
  FROM distinct_lines
)
SELECT * FROM ident WHERE row_id <> kept_row_id
UNION ALL
SELECT * FROM same_key WHERE row_id <> kept_row_id
"""
)
