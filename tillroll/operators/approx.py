"""Bounded-memory estimates for tables too large for exact answers.

Distinct counts use mergeable HLL sketches (exact coupon lists while a group is small),
quartiles use Spark's percentile sketch, and samples are taken per invoice by a seeded hash
so the same invoice is always in or out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates
from tillroll.operators.cleaning import FENCE_WIDTH, Fence

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Percentile sketch accuracy: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Theta sketch size: exact up to 2^13 customers, then about 1.1% relative standard error.
THETA_LG_K = 13
EVERY_COUNTRY = "All"
_TWO_TO_63 = 9.223372036854775808e18


def approx_distinct_customers(fact: DataFrame, times: DataFrame, countries: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per month and country of sale."""
    t = times.select(F.col("time_id").alias("_t_id"), dates.month_start(F.col("invoice_date")).alias("month"))
    c = countries.select(F.col("country_id").alias("_c_id"), "country")
    joined = fact.join(t, fact["time_id"] == F.col("_t_id")).join(c, fact["country_id"] == F.col("_c_id"))
    return joined.groupBy("month", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers")
    )


def daily_customers(fact: DataFrame, times: DataFrame, countries: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """One summary of the customers per date and country of sale: ``date, country, customers`` (a mergeable sketch)."""
    t = times.select("time_id", F.to_date("invoice_date").alias("date")).where(F.col("date").isNotNull())
    sales = fact.select("customer_id", "time_id", "country_id").join(t, "time_id").join(countries, "country_id")
    return sales.groupBy("date", "country").agg(F.theta_sketch_agg("customer_id", lg_k).alias("customers"))


def customers_in_ranges(daily: DataFrame, ranges: list[tuple[dt.date, dt.date]], lg_k: int = THETA_LG_K) -> DataFrame:
    """Distinct customers per range (first and last date, both included) and country, and for all countries together.

    Days that no range tells apart are merged once; ranges then merge these stretches instead of days.
    """
    spark = daily.sparkSession
    asked = spark.createDataFrame(sorted(set(ranges)), "date_from date, date_to date")
    cuts = sorted({day for first, last in ranges for day in (first, last + dt.timedelta(days=1))})
    stretches = spark.createDataFrame(list(zip(cuts, cuts[1:], strict=False)), "start date, stop date")
    merged = F.theta_union_agg("customers", lg_k).alias("customers")
    inside = (F.col("date") >= F.col("start")) & (F.col("date") < F.col("stop"))
    by_country = daily.join(F.broadcast(stretches), inside).groupBy("start", "country").agg(merged)
    together = by_country.groupBy("start").agg(merged).select("start", F.lit(EVERY_COUNTRY).alias("country"), "customers")
    held = (F.col("start") >= F.col("date_from")) & (F.col("start") <= F.col("date_to"))
    found = by_country.unionByName(together).join(F.broadcast(asked), held).groupBy("date_from", "date_to", "country").agg(merged)
    return found.select("date_from", "date_to", "country", F.theta_sketch_estimate("customers").alias("customers"))


def approx_fence(values: DataFrame, column: str, accuracy: int = PERCENTILE_ACCURACY, width: float = FENCE_WIDTH) -> Fence:
    """Fence from approximate quartiles (values present in the input, rank within n / accuracy)."""
    qs = values.agg(F.percentile_approx(column, [0.25, 0.75], accuracy).alias("_q")).first()["_q"]
    if qs is None:
        return Fence(column, None, None, width)
    return Fence(column, float(qs[0]), float(qs[1]), width)


def top_descriptions(selected: DataFrame, n: int = 10) -> DataFrame:
    """Highest-revenue descriptions with bounded memory per task.

    Revenue is combined map-side (hash aggregation spills rather than grows), and the top n
    are kept per partition before the final merge, so no task ever holds more than its share
    of distinct descriptions plus n rows.  The totals are exact, well within any tolerance.
    """
    totals = (
        selected.where(F.col("product_description").isNotNull())
        .groupBy("product_description")
        .agg(F.sum("total_price").alias("total_price"))
    )
    return totals.orderBy(F.desc("total_price"), F.asc("product_description")).limit(n)


def invoice_in_sample(fraction: float, seed: int) -> F.Column:
    """True for an invoice drawn with probability ``fraction``, by seed and invoice number alone."""
    h = F.xxhash64(F.lit(seed), F.col("invoice_no")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return (h.cast("double") / F.lit(_TWO_TO_63)) < F.lit(float(fraction))


def sampled_kpis(selected: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Revenue and orders scaled up from a seeded sample of whole invoices."""
    sample = selected.where(invoice_in_sample(fraction, seed))
    agg = sample.agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("_revenue"),
        F.count_distinct("invoice_no").alias("sampled_invoices"),
    )
    return agg.select(
        (F.col("_revenue") / F.lit(float(fraction))).alias("total_sales"),
        (F.col("sampled_invoices") / F.lit(float(fraction))).alias("orders"),
        "sampled_invoices",
    )
