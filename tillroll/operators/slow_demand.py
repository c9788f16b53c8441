"""Forecasts for products that sell only now and then, beside those of the yearly trend.

Croston's method smooths how much a sale brings and how long sales lie apart, each on its own;
Syntetos and Boylan's factor corrects its upward bias.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.products import TREND_TERMS, forecast_weights

SMOOTHING = 0.1
TEST_MONTHS = 3


def month_after(month: dt.date, months: int = 1) -> dt.date:
    """The first day of the month that lies ``months`` after that of ``month``."""
    number = 12 * month.year + month.month - 1 + months
    return dt.date(number // 12, number % 12 + 1, 1)


def _units_per_day(sales: Column, before: int, smoothing: float) -> Column:
    """Croston's rate from a code's sales (day, units in day order) before day number ``before``; 0 without any."""
    start = F.struct(F.lit(0.0).alias("size"), F.lit(0.0).alias("gap"), F.lit(0).alias("day"))

    def follow(state: Column, sale: Column) -> Column:
        first, units, gap = state["day"] == 0, sale["units"].cast("double"), (sale["day"] - state["day"]).cast("double")
        return F.struct(
            F.when(first, units).otherwise(state["size"] + smoothing * (units - state["size"])).alias("size"),
            F.when(first, gap).otherwise(state["gap"] + smoothing * (gap - state["gap"])).alias("gap"),
            sale["day"].alias("day"),
        )

    def rate(state: Column) -> Column:
        return F.when(state["day"] > 0, (1 - smoothing / 2) * state["size"] / state["gap"]).otherwise(0.0)

    return F.aggregate(F.filter(sales, lambda sale: sale["day"] < before), start, follow, rate)


def slow_forecast(daily: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Per stock code: ``sale_days, predicted_units`` for the month after the last stored, ``error, trend_error``.

    ``daily`` has one row per code and date with units above 0: ``stockcode, date, units``.  The errors
    are mean absolute errors over the last three months, each forecast from the days before it; both
    are NULL with fewer than seven months.  A code's sales meet as one array of at most a row per date.
    """
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span["first"] is None:
        return daily.select("stockcode", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("sale_days", "long"), ("predicted_units", "double"), ("error", "double"), ("trend_error", "double"))])
    first, coming = span["first"].replace(day=1), month_after(span["last"])
    tests = [month_after(coming, -i) for i in range(TEST_MONTHS, 0, -1)]
    tested = month_after(first, TREND_TERMS + TEST_MONTHS) <= coming

    # What a month's units add to the trend forecast of each tested month: a row per month stored.
    weights = {}
    for i, month in enumerate(tests if tested else []):
        for past, _, weight in forecast_weights(first, month_after(month, -1), 1):
            weights.setdefault(past, [0.0] * TEST_MONTHS)[i] = weight
    names = [f"_weight_{i}" for i in range(TEST_MONTHS)]
    table = daily.sparkSession.createDataFrame(
        [(past, *row) for past, row in weights.items()], ", ".join(["_month date", *[f"{n} double" for n in names]])
    )
    month = F.trunc("date", "month")
    codes = daily.withColumn("_month", month).join(F.broadcast(table), "_month", "left").groupBy("stockcode").agg(
        F.count(F.lit(1)).alias("sale_days"),
        F.array_sort(F.collect_list(F.struct((F.datediff("date", F.lit(first)) + 1).alias("day"), "units"))).alias("_sales"),
        *[F.coalesce(F.sum(F.col("units") * F.col(n)), F.lit(0.0)).alias(f"_trend_{i}") for i, n in enumerate(names)],
        *[F.sum(F.when(F.col("_month") == m, F.col("units")).otherwise(0)).alias(f"_sold_{i}") for i, m in enumerate(tests)],
    )

    def forecast(of: dt.date) -> Column:
        return _units_per_day(F.col("_sales"), (of - first).days + 1, smoothing) * (month_after(of) - of).days

    def mean_error(forecasts: list[Column]) -> Column:
        if not tested:
            return F.lit(None).cast("double")
        return sum(F.abs(f - F.col(f"_sold_{i}")) for i, f in enumerate(forecasts)) / TEST_MONTHS

    return codes.select(
        "stockcode",
        "sale_days",
        forecast(coming).alias("predicted_units"),
        mean_error([forecast(m) for m in tests]).alias("error"),
        mean_error([F.col(f"_trend_{i}") for i in range(TEST_MONTHS)]).alias("trend_error"),
    )
