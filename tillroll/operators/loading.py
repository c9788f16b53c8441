"""Insert-only loads of the star schema from clean lines, and the fact build.

Each ``new_*`` function returns only the rows a load appends; the stored rows are never
changed.  Natural keys compare exactly (case and spaces matter).  Dimension lookups are plain
equi-joins: Spark broadcasts a dimension by its size in bytes, or splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import money
from tillroll.operators.keys import assign_ids, first_by_row

CONFLICT_REASON = "duplicate customer_id"


def new_countries(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Countries named in the clean lines but not stored, ids after the stored maximum by first appearance."""
    seen = clean.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.min("row_id").alias("_first"))
    new = seen.join(stored, seen["Country"] == stored["country"], "left_anti")
    return assign_ids(new, stored, "country_id", ["_first"]).select("country_id", F.col("Country").alias("country"))


def new_customers(clean: DataFrame, countries: DataFrame, stored: DataFrame) -> DataFrame:
    """Unstored customers with the country of their first clean line (``countries`` after its load)."""
    first = first_by_row(clean, ["CustomerID"], ["Country"])
    new = first.join(stored, first["CustomerID"] == stored["customer_id"], "left_anti")
    return new.join(countries, new["Country"] == countries["country"], "left").select(
        F.col("CustomerID").alias("customer_id"), "country_id"
    )


def customer_country_conflicts(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """New customers' second and later countries, which a unique customer key refuses."""
    pairs = clean.groupBy("CustomerID", "Country").agg(F.min("row_id").alias("first_row_id"))
    pairs = pairs.join(stored, pairs["CustomerID"] == stored["customer_id"], "left_anti")
    kept = pairs.groupBy("CustomerID").agg(F.min(F.struct("first_row_id", "Country")).alias("_kept"))
    return (
        pairs.join(kept, "CustomerID")
        .where(F.col("first_row_id") != F.col("_kept.first_row_id"))
        .select(
            F.col("CustomerID").alias("customer_id"),
            F.col("Country").alias("country"),
            "first_row_id",
            F.col("_kept.Country").alias("kept_country"),
            F.lit(CONFLICT_REASON).alias("reason"),
        )
    )


def unstored_conflicts(conflicts: DataFrame, stored: DataFrame) -> DataFrame:
    """Refused pairs that an earlier, interrupted load hasn't stored yet."""
    same = [conflicts["customer_id"] == stored["customer_id"], conflicts["country"].eqNullSafe(stored["country"])]
    return conflicts.join(stored, same, "left_anti")


def new_products(
    clean: DataFrame, stored: DataFrame, describe: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """One row per unstored stock code, with the description and price of its first clean line.

    ``describe`` completes the descriptions of these rows if those of the lines are still as typed.
    """
    first = first_by_row(clean.where(F.col("StockCode").isNotNull()), ["StockCode"], ["Description", "UnitPrice"])
    new = first.join(stored, first["StockCode"] == stored["stockcode"], "left_anti")
    numbered = assign_ids(new, stored, "product_id", ["row_id"])
    return (numbered if describe is None else describe(numbered)).select(
        "product_id",
        F.col("StockCode").alias("stockcode"),
        F.col("Description").alias("description"),
        F.col("UnitPrice").alias("unit_price"),
    )


def new_product_variants(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct (code, description, price) of an unstored code: the variant-grain product load.

    Looking sales up by code alone then yields one fact row per variant, inflating revenue.
    """
    triples = (
        clean.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description", "UnitPrice")
        .agg(F.min("row_id").alias("_first"))
    )
    new = triples.join(stored, triples["StockCode"] == stored["stockcode"], "left_anti")
    return assign_ids(new, stored, "product_id", ["_first"]).select(
        "product_id",
        F.col("StockCode").alias("stockcode"),
        F.col("Description").alias("description"),
        F.col("UnitPrice").alias("unit_price"),
    )


def new_times(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Unstored sale timestamps (to the microsecond) with their calendar parts, ids in time order."""
    seen = clean.where(F.col("InvoiceDate").isNotNull()).select("InvoiceDate").distinct()
    new = seen.join(stored, seen["InvoiceDate"] == stored["invoice_date"], "left_anti")
    ts = F.col("InvoiceDate")
    return assign_ids(new, stored, "time_id", ["InvoiceDate"]).select(
        "time_id",
        ts.alias("invoice_date"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    )


def keyed_sale_lines(
    clean: DataFrame,
    countries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    times: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Clean lines of known customers with their surrogate ids and totals in whole cents.

    A code with several product rows yields one row per product row.  Lines with a NULL key
    are dropped (inner joins never match NULL).
    """
    lines = clean.select(
        "row_id",
        "CustomerID",
        "Country",
        "InvoiceDate",
        "InvoiceNo",
        "StockCode",
        "Quantity",
        money.line_cents(F.col("Quantity"), F.col("UnitPrice")).alias("line_cents"),
        *carry,
    ).where(F.col("InvoiceNo").isNotNull())
    known = lines.join(customers.select("customer_id"), lines["CustomerID"] == F.col("customer_id"), "left_semi")
    # Dimension keys are renamed first: column names are case-insensitive, so ``country``
    # would clash with ``Country``.
    country_ids = countries.select(F.col("country").alias("_country"), "country_id")
    product_ids = products.select(F.col("stockcode").alias("_stockcode"), "product_id")
    time_ids = times.select(F.col("invoice_date").alias("_invoice_date"), "time_id")
    return (
        known.join(country_ids, F.col("Country") == F.col("_country"))
        .join(product_ids, F.col("StockCode") == F.col("_stockcode"))
        .join(time_ids, F.col("InvoiceDate") == F.col("_invoice_date"))
        .select(
            F.col("CustomerID").alias("customer_id"),
            "country_id",
            "time_id",
            F.col("InvoiceNo").alias("invoice_no"),
            "product_id",
            "row_id",
            F.col("Quantity").alias("quantity"),
            "line_cents",
            *carry,
        )
    )


def build_facts(
    clean: DataFrame, countries: DataFrame, customers: DataFrame, products: DataFrame, times: DataFrame
) -> DataFrame:
    """New fact rows: one per (customer, country, time, invoice, product), quantity and total summed.

    Lines are spread by all five keys before they are summed.  Otherwise Spark would sum them where
    the customer lookup left them, and one large customer's lines would stay in a single task.
    """
    keyed = keyed_sale_lines(clean, countries, customers, products, times)
    return keyed.repartition(*schemas.FACT_GRAIN).groupBy(*schemas.FACT_GRAIN).agg(
        F.sum("quantity").alias("quantity"),
        money.from_cents(F.sum("line_cents")).alias("total_price"),
    )


def grain_match(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[k] == right[k] for k in schemas.FACT_GRAIN]


def unstored_facts(facts: DataFrame, stored: DataFrame, times: DataFrame) -> DataFrame:
    """Fact rows whose five keys are not stored yet.

    ``times`` holds the time ids of ``facts``.  Only stored facts in their span can match, so a small
    load reads few row groups of a long history.
    """
    return facts.join(same_span(times, stored), grain_match(facts, stored), "left_anti")


def same_span(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored facts whose time ids lie between the smallest and the largest of ``facts``."""
    span = facts.agg(F.min("time_id").alias("first"), F.max("time_id").alias("last")).first()
    return stored.where(F.col("time_id").between(F.lit(span["first"]), F.lit(span["last"])))


def revenue_reconciliation(clean: DataFrame, customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per invoice of known customers: rounded line revenue against the built facts, and the fan-out."""
    lines = clean.where(F.col("InvoiceNo").isNotNull()).join(
        customers.select("customer_id"), F.col("CustomerID") == F.col("customer_id"), "left_semi"
    )
    per_invoice = lines.groupBy(F.col("InvoiceNo").alias("invoice_no")).agg(
        money.from_cents(F.sum(money.line_cents(F.col("Quantity"), F.col("UnitPrice")))).alias("line_total"),
        F.count(F.lit(1)).alias("_lines"),
    )
    built = facts.groupBy("invoice_no").agg(
        F.sum("total_price").cast(money.CENTS).alias("_fact_total"), F.count(F.lit(1)).alias("_facts")
    )
    joined = per_invoice.join(built, "invoice_no", "left")
    fact_total = F.coalesce(F.col("_fact_total"), F.lit(0).cast(money.CENTS))
    return joined.select(
        "invoice_no",
        "line_total",
        fact_total.alias("fact_total"),
        (F.coalesce(F.col("_facts"), F.lit(0)) - F.col("_lines")).alias("fan_out"),
        (fact_total == F.col("line_total")).alias("ok"),
    )


def fact_integrity(
    fact: DataFrame, customers: DataFrame, countries: DataFrame, products: DataFrame, times: DataFrame
) -> DataFrame:
    """Counts of repeated rows, repeated keys, dangling ids and fan-out codes in a stored fact table."""
    grain = schemas.FACT_GRAIN
    repeated_rows = (
        fact.groupBy(*fact.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("count"))
        .select(F.lit("repeated_rows").alias("check_name"), "count")
    )
    repeated_keys = (
        fact.groupBy(*grain)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("repeated_keys").alias("check_name"), "count")
    )

    def missing(name: str, dim: DataFrame, key: str) -> DataFrame:
        return (
            fact.select(key)
            .join(dim.select(key), key, "left_anti")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(name).alias("check_name"), "count")
        )

    multi_codes = products.groupBy("stockcode").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    fan_out_ids = products.join(multi_codes, "stockcode", "left_semi").select("product_id")
    code_fan_out = (
        fact.join(fan_out_ids, "product_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("code_fan_out").alias("check_name"), "count")
    )
    parts = [
        repeated_rows,
        repeated_keys,
        missing("missing_customer", customers, "customer_id"),
        missing("missing_country", countries, "country_id"),
        missing("missing_product", products, "product_id"),
        missing("missing_time", times, "time_id"),
        code_fan_out,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("count").cast("long").alias("count"))
