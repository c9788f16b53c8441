"""The dashboard's sales view, its filter and every figure computed from a selection.

All figures are group-by aggregations with map-side partial aggregation.  Top-n lists use a
distributed top-k (``orderBy(...).limit(n)`` plans as TakeOrderedAndProject) or, per group, a
row-number filter that Spark turns into a per-task group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates, money
from tillroll.operators.ranking import with_global_rank

SMALL_SLICE = 0.05
TOP_N = 10

VIEW_COLUMNS = (
    "customer_id",
    "product_description",
    "unit_price",
    "quantity",
    "total_price",
    "invoice_no",
    "time_id",
    "invoice_date",
    "year",
    "month",
    "day",
    "country",
)


@dataclass(frozen=True)
class Selection:
    """A dashboard filter: exact country, exact product description and an inclusive date range.

    ``None`` leaves a condition out; conditions are ANDed.  No value is special.
    """

    country: str | None = None
    product: str | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None


def sales_view(fact: DataFrame, products: DataFrame, times: DataFrame, countries: DataFrame) -> DataFrame:
    """Each fact row with its product, date and country; rows missing any of the three are dropped."""
    p = products.select(
        F.col("product_id").alias("_p_id"), F.col("description").alias("product_description"), "unit_price"
    )
    t = times.select(
        F.col("time_id").alias("_t_id"),
        F.to_date("invoice_date").alias("invoice_date"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day").cast("int").alias("day"),
    )
    c = countries.select(F.col("country_id").alias("_c_id"), "country")
    joined = (
        fact.join(p, fact["product_id"] == F.col("_p_id"))
        .join(t, fact["time_id"] == F.col("_t_id"))
        .join(c, fact["country_id"] == F.col("_c_id"))
    )
    return joined.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        "product_description",
        "unit_price",
        "quantity",
        "total_price",
        "invoice_no",
        F.col("time_id").cast("string").alias("time_id"),
        "invoice_date",
        "year",
        "month",
        "day",
        "country",
    )


def filter_sales(view: DataFrame, selection: Selection | None = None) -> DataFrame:
    s = selection or Selection()
    out = view
    if s.country is not None:
        out = out.where(F.col("country") == F.lit(s.country))
    if s.product is not None:
        out = out.where(F.col("product_description") == F.lit(s.product))
    if s.date_from is not None:
        out = out.where(F.col("invoice_date") >= F.lit(s.date_from))
    if s.date_to is not None:
        out = out.where(F.col("invoice_date") <= F.lit(s.date_to))
    return out


def sales_kpis(selected: DataFrame) -> DataFrame:
    """Total revenue (0 when empty), exact distinct orders and exact distinct customers."""
    return selected.agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_sales"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def kpi_texts(kpis: DataFrame) -> DataFrame:
    """The key figures as the dashboard shows them: ``$1,234.50``, ``1,234`` and ``1,234``."""
    return kpis.select(
        money.currency_text(F.col("total_sales")).alias("total_sales"),
        money.count_text(F.col("orders")).alias("orders"),
        money.count_text(F.col("customers")).alias("customers"),
    )


def revenue_by_country(selected: DataFrame) -> DataFrame:
    return selected.groupBy("country").agg(F.sum("total_price").alias("revenue"))


def country_revenue_share(selected: DataFrame, small: float = SMALL_SLICE) -> DataFrame:
    """Percent of the selection's revenue per country; ``small`` flags slices strictly under 5%."""
    by_country = revenue_by_country(selected)
    total = by_country.agg(F.sum("revenue").alias("_total"))
    return (
        by_country.crossJoin(F.broadcast(total))
        .where(F.col("_total") != 0)
        .select(
            "country",
            "revenue",
            (F.lit(100.0) * F.col("revenue") / F.col("_total")).alias("share_pct"),
            (F.col("revenue") < F.lit(small) * F.col("_total")).alias("small"),
        )
    )


def daily_sales(selected: DataFrame) -> DataFrame:
    return selected.groupBy("invoice_date").agg(F.sum("total_price").alias("revenue")).orderBy("invoice_date")


def exact_total() -> Column:
    """Revenue added up in decimals, so that equal totals are equal and ties go by the key."""
    return F.sum(F.col("total_price").cast("decimal(20,4)")).cast("double")


def _ranked_top(totals: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the highest ``total_price``, ties to the smaller key; rank 1..n."""
    top = totals.orderBy(F.desc("total_price"), F.asc(key)).limit(n)
    order = Window.orderBy(F.desc("total_price"), F.asc(key))
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_products(selected: DataFrame, n: int = TOP_N) -> DataFrame:
    totals = (
        selected.where(F.col("product_description").isNotNull())
        .groupBy("product_description")
        .agg(exact_total().alias("total_price"))
    )
    return _ranked_top(totals, "product_description", n).select("rank", "product_description", "total_price")


def top_customers(selected: DataFrame, n: int = TOP_N) -> DataFrame:
    totals = selected.groupBy("customer_id").agg(exact_total().alias("total_price"))
    return _ranked_top(totals, "customer_id", n).select(
        "rank", "customer_id", "total_price", money.two_decimals(F.col("total_price")).alias("total_price_text")
    )


def top_products_by_country(selected: DataFrame, n: int = TOP_N) -> DataFrame:
    totals = (
        selected.where(F.col("product_description").isNotNull())
        .groupBy("country", "product_description")
        .agg(exact_total().alias("total_price"))
    )
    order = Window.partitionBy("country").orderBy(F.desc("total_price"), F.asc("product_description"))
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("country", F.col("rank").cast("int").alias("rank"), "product_description", "total_price")
    )


def with_month(selected: DataFrame) -> DataFrame:
    return selected.withColumn("_month", dates.month_start(F.col("invoice_date")))


def customer_monthly_spend(selected: DataFrame) -> DataFrame:
    return (
        with_month(selected)
        .groupBy("customer_id", F.col("_month").alias("month"))
        .agg(
            F.sum("total_price").alias("spend"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_customer_value(selected: DataFrame) -> DataFrame:
    """Per month, the mean spend of the customers active that month (not cumulative)."""
    per_customer = (
        with_month(selected).groupBy("_month", "customer_id").agg(F.sum("total_price").alias("_spend"))
    )
    return per_customer.groupBy(F.col("_month").alias("month")).agg(
        F.avg("_spend").alias("clv"), F.count(F.lit(1)).alias("active_customers")
    )


def first_purchase_month(selected: DataFrame) -> DataFrame:
    first = selected.groupBy("customer_id").agg(F.min("invoice_date").alias("first_date"))
    month = dates.month_start(F.col("first_date"))
    return first.select("customer_id", "first_date", month.alias("month"), dates.month_label(month).alias("month_label"))


def new_customer_share(selected: DataFrame) -> DataFrame:
    """Per month, the percent of all selected customers who first bought in it (sums to 100)."""
    firsts = first_purchase_month(selected)
    per_month = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    total = firsts.agg(F.count(F.lit(1)).alias("_customers"))
    return per_month.crossJoin(F.broadcast(total)).select(
        "month", "new_customers", (F.lit(100.0) * F.col("new_customers") / F.col("_customers")).alias("share_pct")
    )


def clv_and_new_share(selected: DataFrame) -> DataFrame:
    """Monthly value and new-customer share joined on month (months without a new customer drop out)."""
    clv = monthly_customer_value(selected)
    share = new_customer_share(selected)
    return clv.join(share, "month").select(
        "month", dates.month_label(F.col("month")).alias("month_label"), "clv", "share_pct"
    )


def monthly_revenue_by_country(selected: DataFrame) -> DataFrame:
    return (
        with_month(selected)
        .groupBy(F.col("_month").alias("month"), "country")
        .agg(
            F.sum("total_price").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def cohort_activity(selected: DataFrame) -> DataFrame:
    """Buyers and revenue per first-purchase cohort and later month.

    Rows are first reduced to one per customer and month, so the join with each customer's
    cohort never carries raw fact rows.
    """
    monthly = with_month(selected).groupBy("customer_id", "_month").agg(F.sum("total_price").alias("_spend"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("_month").alias("cohort"))
    joined = monthly.join(cohorts, "customer_id")
    per_cell = joined.groupBy("cohort", F.col("_month").alias("month")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_spend").alias("revenue")
    )
    months_since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return per_cell.select("cohort", "month", months_since.cast("int").alias("months_since"), "customers", "revenue")


def sales_detail_sorted(selected: DataFrame) -> DataFrame:
    """The selection with a 1-based position in text order of customer_id.

    Further columns only spread one customer's rows over several range partitions; the order
    among rows of one customer is otherwise not promised.
    """
    order = ["customer_id", "invoice_no", "time_id", "product_description", "quantity", "total_price"]
    ranked = with_global_rank(selected, order, "position")
    return ranked.select("position", *VIEW_COLUMNS).orderBy("position")


def filter_choices(view: DataFrame) -> DataFrame:
    countries = (
        view.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("country").alias("kind"), "value", "rows")
    )
    products = (
        view.where(F.col("product_description").isNotNull())
        .groupBy(F.col("product_description").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("product").alias("kind"), "value", "rows")
    )
    return countries.unionByName(products)


def date_bounds(view: DataFrame) -> DataFrame:
    return view.agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
