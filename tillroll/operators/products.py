"""Questions about products: repaired sales facts, cross-selling, returns and expected demand."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import runtime, schemas
from tillroll.functions import dates, money

FORECAST_MONTHS = 12
# Terms of the monthly trend: intercept, time, and the month's position on the unit circle.
TREND_TERMS = 4


def repaired_facts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stored facts with each sale counted once, one row per (customer, country, time, invoice, code).

    Reruns store a sale again, and a code with several product rows stores it once per row.  Such
    copies agree in everything but the product row, so every product id is first replaced by the
    smallest one of its code; rows that are then equal (totals to the cent) are one sale.  An id
    without a product row stays as it is.  ``copies_removed`` counts the rows dropped.
    """
    of_code = Window.partitionBy("stockcode")
    first_id = products.select("product_id", F.min("product_id").over(of_code).alias("_first_id"))
    first_id = first_id.groupBy(F.col("product_id").alias("_product_id")).agg(F.min("_first_id").alias("_first_id"))
    coded = fact.join(first_id, F.col("product_id") == F.col("_product_id"), "left").select(
        *[c for c in schemas.FACT_GRAIN if c != "product_id"],
        F.coalesce("_first_id", "product_id").alias("product_id"),
        "quantity",
        F.col("total_price").cast(money.CENTS).alias("total_price"),
    )
    sales = coded.groupBy(*schemas.FACT_GRAIN, "quantity", "total_price").agg(F.count(F.lit(1)).alias("_copies"))
    return sales.groupBy(*schemas.FACT_GRAIN).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").cast(money.CENTS).alias("total_price"),
        F.sum(F.col("_copies") - 1).alias("copies_removed"),
    )


def also_bought(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per stock code, the ``n`` other codes that share the most invoices with it.

    Repeated facts and several product rows of a code count once per invoice.  Each pair of codes
    is formed in one order only, counted, and then read both ways.  Invoices have many more pairs than
    codes, so they are spread over a fixed number of tasks, not over as few as their own size asks for.
    """
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = products.select("product_id", "stockcode").where(F.col("stockcode").isNotNull())
    sold = fact.select("invoice_no", "product_id").join(codes, "product_id")
    baskets = sold.where(F.col("invoice_no").isNotNull()).select("invoice_no", "stockcode").distinct()
    spread = baskets.repartition(tasks, "invoice_no")
    pairs = (
        spread.join(spread.withColumnRenamed("stockcode", "other_code"), "invoice_no")
        .where(F.col("stockcode") < F.col("other_code"))
        .groupBy("stockcode", "other_code")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    both_ways = pairs.select(
        F.explode(
            F.array(
                F.struct("stockcode", "other_code", "invoices"),
                F.struct(F.col("other_code").alias("stockcode"), F.col("stockcode").alias("other_code"), "invoices"),
            )
        ).alias("_p")
    ).select("_p.*")
    best = Window.partitionBy("stockcode").orderBy(F.desc("invoices"), "other_code")
    top = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    per_code = baskets.groupBy("stockcode").agg(F.count(F.lit(1)).alias("_with_code"))
    per_other = per_code.select(F.col("stockcode").alias("other_code"), F.col("_with_code").alias("_with_other"))
    every = baskets.agg(F.count_distinct("invoice_no").alias("_all"))
    share = F.col("invoices") / F.col("_with_code")
    return (
        top.join(per_code, "stockcode")
        .join(per_other, "other_code")
        .crossJoin(F.broadcast(every))
        .select(
            "stockcode",
            "rank",
            "other_code",
            "invoices",
            (F.lit(100.0) * share).alias("share_pct"),
            (share / (F.col("_with_other") / F.col("_all"))).alias("lift"),
        )
    )


def _latest_fitting_sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Returns with the sale each one reverses, from sales and returns in order of time per customer and code.

    A sale is forgotten once a later one has at least as many units, so what is remembered has
    falling units and the latest sale that fits is found by bisection.
    """
    minus_sold: list[int] = []
    sales: list[tuple[int, float]] = []
    for batch in batches:
        found = []
        for place, quantity, row_id, price in zip(*[batch[c].to_pylist() for c in ("_place", "Quantity", "row_id", "UnitPrice")]):
            if place == 1:
                minus_sold, sales = [], []
            if quantity < 0:
                fitting = bisect_right(minus_sold, quantity)
                found.append(sales[fitting - 1] if fitting else (None, None))
                continue
            while minus_sold and minus_sold[-1] >= -quantity:
                minus_sold.pop()
                sales.pop()
            minus_sold.append(-quantity)
            sales.append((row_id, price))
        returns = batch.filter(pc.less(batch["Quantity"], 0))
        yield pa.RecordBatch.from_arrays(
            [
                *[returns[c] for c in ("row_id", "customer_id", "stockcode", "Quantity")],
                pa.array([row_id for row_id, _ in found], pa.int64()),
                pa.array([price for _, price in found], pa.float64()),
            ],
            ["row_id", "customer_id", "stockcode", "Quantity", "sale_row_id", "price"],
        )


def match_returns(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per returned line, the latest earlier sale it can reverse, and the refund at that sale's price.

    A sale fits if customer and code are the same, it is dated at or before the return and has at
    least as many units; of equally late sales the smallest ``row_id`` counts.  Lines keyed or sent
    twice are one line.  Each customer and code is read once in order of time, so the work grows
    with the lines and not with the pairs of returns and sales.
    """
    runtime.ship_with_tasks(__name__)
    cells = [f.name for f in schemas.INVOICE_LINES.fields if f.name not in ("row_id", "file_name", "sheet_row")]
    dated = (
        lines.where(F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & (F.col("Quantity") != 0))
        .withColumn("_at", dates.parse_invoice_ts(F.col("InvoiceDate")))
        .where(dates.in_window(F.col("_at"), as_of))
    )
    # Equal lines are brought together before they are counted: a task that reads a large file would hold most of it.
    spread = dated.repartition("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate")
    once = spread.groupBy(*cells, "_at").agg(F.min("row_id").alias("row_id"))
    is_return = F.col("Quantity") < 0
    known = once.withColumn("customer_id", F.col("CustomerID").try_cast("long")).withColumnRenamed("StockCode", "stockcode")
    moves = known.where(is_return | ((F.col("UnitPrice") > 0) & F.col("customer_id").isNotNull()))
    in_time = Window.partitionBy("customer_id", "stockcode").orderBy("_at", is_return, F.desc("row_id"))
    ordered = moves.select(
        "row_id", "customer_id", "stockcode", "Quantity", "UnitPrice", F.row_number().over(in_time).alias("_place")
    )
    matched = ordered.mapInArrow(
        _latest_fitting_sales,
        "row_id long, customer_id long, stockcode string, Quantity long, sale_row_id long, price double",
    )
    units = -F.col("Quantity")
    return matched.select(
        "row_id", "customer_id", "stockcode", units.alias("units"), "sale_row_id", (units * F.col("price")).alias("refund")
    )


def monthly_demand(repaired: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Units and revenue per stock code and calendar month, from repaired facts."""
    codes = products.groupBy("product_id").agg(F.min("stockcode").alias("stockcode"))
    months = times.select("time_id", dates.month_start(F.col("invoice_date")).alias("month"))
    return (
        repaired.join(codes, "product_id")
        .join(months, "time_id")
        .groupBy("stockcode", "month")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").cast("double").alias("revenue"))
    )


def daily_units(repaired: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Units per stock code and date, from repaired facts; dates whose units aren't above 0 are left out."""
    codes = products.groupBy("product_id").agg(F.min("stockcode").alias("stockcode"))
    dated = times.select("time_id", F.to_date("invoice_date").alias("date")).where(F.col("date").isNotNull())
    sold = repaired.join(codes, "product_id").join(dated, "time_id")
    return sold.groupBy("stockcode", "date").agg(F.sum("quantity").alias("units")).where(F.col("units") > 0)


def _trend(months: np.ndarray, origin: int) -> np.ndarray:
    """One row of trend terms per month number (12 × year + month − 1), time counted from ``origin``."""
    angle = 2 * np.pi * (months % 12 + 1) / 12
    return np.column_stack([np.ones(len(months)), (months - origin) / 12, np.sin(angle), np.cos(angle)])


def forecast_weights(first: dt.date, last: dt.date, periods: int = FORECAST_MONTHS) -> list[tuple[dt.date, dt.date, float]]:
    """(past month, future month, weight): a least-squares forecast is this weighted sum of the past.

    All codes are fitted over the same months, so the weights don't depend on the code.
    """
    start, end = (12 * d.year + d.month - 1 for d in (first, last))
    past, future = np.arange(start, end + 1), np.arange(end + 1, end + 1 + periods)
    if len(past) < TREND_TERMS:
        return []
    weights = _trend(future, start) @ np.linalg.pinv(_trend(past, start))

    def month(number: int) -> dt.date:
        return dt.date(int(number) // 12, int(number) % 12 + 1, 1)

    return [
        (month(p), month(f), float(weights[i, j])) for i, f in enumerate(future) for j, p in enumerate(past)
    ]


def demand_forecast(demand: DataFrame, periods: int = FORECAST_MONTHS) -> DataFrame:
    """Expected units and revenue per stock code for the months after the last sale.

    Each code's monthly figures (0 in months without sales) follow a least-squares trend with a
    yearly wave.  Results are not clipped at 0.  With fewer than four months there are no rows.
    """
    span = demand.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    weights = forecast_weights(span["first"], span["last"], periods) if span["first"] else []
    # Twelve rows per calendar month of history: small at any number of sales.
    table = demand.sparkSession.createDataFrame(weights, "_past date, month date, _weight double")
    return (
        demand.withColumnRenamed("month", "_past")
        .join(F.broadcast(table), "_past")
        .groupBy("stockcode", "month")
        .agg(
            F.sum(F.col("units") * F.col("_weight")).alias("predicted_units"),
            F.sum(F.col("revenue") * F.col("_weight")).alias("predicted_revenue"),
        )
    )
