"""Jobs on how customers behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import lifetimes, purchasing, recommendations
from tillroll.sources.tables import read_table


def customer_retention_curves(spark: SparkSession, tables_dir: str, gap: int = lifetimes.ACTIVE_MONTHS) -> DataFrame:
    """How long customers of each first-purchase month keep buying, counting those still active correctly."""
    times = read_table(spark, tables_dir, "time_dimension").select("time_id", "invoice_date")
    sales = read_table(spark, tables_dir, "sales_fact").select("customer_id", "time_id").join(times, "time_id")
    return lifetimes.retention_curves(sales, gap)


def customer_recommendations(
    spark: SparkSession, tables_dir: str, n: int = 10, seed: int = recommendations.SEED, target: str | None = None
) -> DataFrame:
    """For each customer, the ``n`` product codes they haven't bought yet and are most likely to buy next.

    ``target``, a fresh folder of the session's shared folder unless given, also receives ``holdout_report``:
    with the last invoice of every customer hidden, how many of its codes new to the customer are
    recommended, beside the number that each customer's best-selling unbought codes reach.
    """
    target = target or runtime.new_work_dir(spark, "recommendations")
    products = read_table(spark, tables_dir, "product_dimension").select("product_id", "stockcode")
    products = products.where(F.col("stockcode").isNotNull())
    sold = read_table(spark, tables_dir, "sales_fact").select("customer_id", "invoice_no", "time_id", "product_id")
    purchases = sold.where(F.col("customer_id").isNotNull()).join(products, "product_id").drop("product_id").distinct()
    purchases.write.parquet(f"{target}/purchases")
    purchases = spark.read.parquet(f"{target}/purchases")

    for name, rows in zip(("earlier", "hidden"), recommendations.without_last_invoice(purchases)):
        rows.write.parquet(f"{target}/{name}")
    earlier, hidden = spark.read.parquet(f"{target}/earlier"), spark.read.parquet(f"{target}/hidden")
    codes = recommendations.numbered_codes(earlier, products)
    found = [
        recommendations.hidden_codes_found(advice, hidden)
        for advice in (recommendations.recommend(earlier, codes, n, seed), recommendations.best_sellers(earlier, codes, n))
    ]
    report = spark.createDataFrame([(hidden.count(), *found)], "hidden_codes long, recommended long, best_sellers long")
    report.write.parquet(f"{target}/holdout_report")

    bought = earlier.unionByName(hidden)
    codes = recommendations.numbered_codes(bought, products)
    recommendations.recommend(bought, codes, n, seed).write.parquet(f"{target}/recommendations")
    return spark.read.parquet(f"{target}/recommendations")



def expected_customer_value(spark: SparkSession, tables_dir: str, horizon: int = 90) -> DataFrame:
    """How often each customer will buy in the next ``horizon`` days and what that is worth.

    The model learns from all but the last ``horizon`` days stored; ``actual_days`` shows what happened
    in them.  Beside the result, the run's folder holds ``model`` (the fitted parameters) and ``totals``
    (expected and actual buying days of all customers).
    """
    work = runtime.new_work_dir(spark, "customer-value")
    times = read_table(spark, tables_dir, "time_dimension").select("time_id", F.to_date("invoice_date").alias("invoice_date"))
    sales = read_table(spark, tables_dir, "sales_fact").select("customer_id", "time_id", "total_price").join(times, "time_id")
    sales = sales.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    sales.groupBy("customer_id", "invoice_date").agg(F.sum("total_price").alias("total_price")).write.parquet(f"{work}/days")
    days = spark.read.parquet(f"{work}/days")
    last = days.agg(F.max("invoice_date")).first()[0]
    purchasing.purchase_figures(days, F.date_sub(F.lit(last).cast("date"), horizon)).write.parquet(f"{work}/figures")
    figures = spark.read.parquet(f"{work}/figures")
    model = purchasing.fit_purchases(figures)
    if model is None:
        expected = figures.withColumn("expected_days", F.lit(None).cast("double"))
    else:
        spark.createDataFrame([model]).write.parquet(f"{work}/model")
        expected = purchasing.with_expected_days(figures, model, horizon)
    value = (F.col("expected_days") * F.col("value_per_day")).alias("expected_value")
    result = expected.select("customer_id", "repeats", "recency", "age", "expected_days", value, "actual_days")
    result.write.parquet(f"{work}/customers")
    result = spark.read.parquet(f"{work}/customers")
    result.agg(F.sum("expected_days").alias("expected_days"), F.sum("actual_days").alias("actual_days")).write.parquet(f"{work}/totals")
    return result


CUSTOMER_RETENTION_CURVES_SQL = """
WITH months AS (
  SELECT customer_id, date_trunc('month', min(invoice_date)) AS cohort, date_trunc('month', max(invoice_date)) AS last
  FROM sales_fact JOIN time_dimension USING (time_id) GROUP BY customer_id
), lifetimes AS (
  SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, last) AS lifetime,
         date_diff('month', last, (SELECT max(last) FROM months)) >= 3 AS has_left
  FROM months
), grid AS (
  SELECT cohort, unnest(range(max(lifetime) + 1)) AS months_since FROM lifetimes GROUP BY cohort
), curve AS (
  SELECT g.cohort, g.months_since, count(*) AS at_risk,
         count(*) FILTER (WHERE l.lifetime = g.months_since AND has_left) AS left_customers
  FROM grid g JOIN lifetimes l ON l.cohort = g.cohort AND l.lifetime >= g.months_since GROUP BY ALL
)
SELECT cohort, CAST(months_since AS INTEGER) AS months_since, at_risk, left_customers,
       product(1 - left_customers / at_risk) OVER (PARTITION BY cohort ORDER BY months_since) AS retained_share
FROM curve
"""
