"""How long customers keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIVE_MONTHS = 3


def retention_curves(sales: DataFrame, gap: int = ACTIVE_MONTHS) -> DataFrame:
    """Per month of first purchase: the share of customers retained after 0, 1, ... whole months.

    ``sales`` has ``customer_id, invoice_date``.  A customer whose last purchase lies at least ``gap``
    months before the last month stored has left; others count only as far as their lifetime is known
    (the product-limit estimate).  After one row per customer everything is counts per cohort and month.
    """
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    customers = sales.groupBy("customer_id").agg(F.min(month).alias("cohort"), F.max(month).alias("last"))
    stored = customers.agg(F.max("last").alias("_stored"))
    left = (F.col("last") <= F.col("_stored") - gap).cast("long")
    counts = customers.crossJoin(F.broadcast(stored)).groupBy("cohort", (F.col("last") - F.col("cohort")).alias("months_since"))
    counts = counts.agg(F.count(F.lit(1)).alias("_customers"), F.sum(left).alias("_left"))
    every = counts.groupBy("cohort").agg(F.max("months_since").alias("_longest"))
    every = every.select("cohort", F.explode(F.sequence(F.lit(0), "_longest")).alias("months_since"))
    cohort = Window.partitionBy("cohort").orderBy("months_since")
    table = every.join(counts, ["cohort", "months_since"], "left").select(
        "cohort",
        "months_since",
        F.sum("_customers").over(cohort.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce("_left", F.lit(0)).alias("left_customers"),
    )
    stay = F.collect_list(1 - F.col("left_customers") / F.col("at_risk")).over(cohort)
    return table.select(
        F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since",
        "at_risk",
        "left_customers",
        F.aggregate(stay, F.lit(1.0), lambda a, x: a * x).alias("retained_share"),
    )
