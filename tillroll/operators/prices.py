"""Price history of product codes: which price was in force when, and what unpriced sales were worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates


def price_periods(clean: DataFrame) -> DataFrame:
    """One row per code and period: ``stockcode, valid_from, valid_to, unit_price, lines, revenue, full_revenue``.

    A date's price is its most frequent one (ties: the higher).  A period starts where the price differs
    from that of the code's date before; it ends where the next one starts.  Lines are first summed
    per code, date and price, so a code that holds most lines costs a row per price and day.
    """
    priced = clean.where(F.col("StockCode").isNotNull()).groupBy(
        F.col("StockCode").alias("stockcode"), F.to_date("InvoiceDate").alias("_date"), F.col("UnitPrice").alias("_price")
    )
    priced = priced.agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("TotalPrice").alias("_revenue"), F.sum("Quantity").alias("_quantity")
    )
    daily = priced.groupBy("stockcode", "_date").agg(
        F.max(F.struct("_lines", "_price"))["_price"].alias("unit_price"),
        *[F.sum(c).alias(c) for c in ("_lines", "_revenue", "_quantity")],
    )
    in_order = Window.partitionBy("stockcode").orderBy("_date")
    changed = ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(in_order))
    starts = daily.withColumn("_start", F.when(changed, F.col("_date")))
    placed = starts.withColumn("valid_from", F.max("_start").over(in_order))
    periods = placed.groupBy("stockcode", "valid_from", "unit_price").agg(
        F.sum("_lines").alias("lines"), F.sum("_revenue").alias("revenue"), F.sum("_quantity").alias("_quantity")
    )
    following = F.lead("valid_from").over(Window.partitionBy("stockcode").orderBy("valid_from"))
    return periods.select(
        "stockcode",
        "valid_from",
        following.alias("valid_to"),
        "unit_price",
        "lines",
        "revenue",
        (F.col("_quantity") * F.col("unit_price")).alias("full_revenue"),
    )


def price_in_force(sales: DataFrame, periods: DataFrame, code: str, date: str, until: dt.date) -> DataFrame:
    """``sales`` with the ``unit_price`` of their code on their date; NULL where no period holds it.

    Periods are listed under every calendar month that they touch, up to ``until``.  The join then
    matches code and month by equality, and compares dates only among a month's periods, so it needs
    no comparison of all sales with all periods of a code.
    """
    last = F.coalesce(F.date_sub("valid_to", 1), F.greatest(F.lit(until), F.col("valid_from")))
    months = F.sequence(dates.month_start(F.col("valid_from")), dates.month_start(last), F.expr("INTERVAL 1 MONTH"))
    by_month = periods.select(
        F.col("stockcode").alias("_code"), F.explode(months).alias("_month"), "valid_from", "valid_to", "unit_price"
    )
    match = (
        (F.col(code) == F.col("_code"))
        & (dates.month_start(F.col(date)) == F.col("_month"))
        & (F.col(date) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(date) < F.col("valid_to")))
    )
    return sales.join(by_month, match, "left").drop("_code", "_month", "valid_from", "valid_to")


def unpriced_sales(lines: DataFrame, periods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lines that sold goods without a usable price, valued at the price in force: ``row_id, stockcode, quantity, unit_price, value``."""
    sold = lines.select(
        "row_id",
        F.col("StockCode").alias("stockcode"),
        F.col("Quantity").alias("quantity"),
        F.coalesce(F.col("UnitPrice") > 0, F.lit(False)).alias("_priced"),
        dates.parse_invoice_ts(F.col("InvoiceDate")).alias("_ts"),
    )
    sold = sold.where((F.col("quantity") > 0) & F.col("stockcode").isNotNull() & ~F.col("_priced"))
    sold = sold.where(dates.in_window(F.col("_ts"), as_of)).withColumn("_date", F.to_date("_ts"))
    valued = price_in_force(sold, periods, "stockcode", "_date", as_of.date())
    return valued.select("row_id", "stockcode", "quantity", "unit_price", (F.col("quantity") * F.col("unit_price")).alias("value"))
