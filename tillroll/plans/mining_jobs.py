"""The mining job over the stored facts: features, elbow, segments, regression, forecast, report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators import mining
from tillroll.operators.mining import SegmentModel
from tillroll.sources.tables import read_table

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
SPEND_PERCENTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# Rank error of the approximate percentiles: at most n / APPROX_ACCURACY positions.
APPROX_ACCURACY = 10_000

CUSTOMER_FEATURES_SQL = """
WITH j AS (
  SELECT sf.customer_id, sf.total_price, sf.invoice_no, td.invoice_date
  FROM sales_fact sf JOIN time_dimension td ON sf.time_id = td.time_id
), g AS (
  SELECT customer_id, sum(total_price) AS total_price, avg(total_price) AS avg_sales,
         count(invoice_no) AS transaction_count, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
  FROM j GROUP BY customer_id
), l AS (
  SELECT *, greatest(CAST(floor((epoch(last_purchase) - epoch(first_purchase)) / 86400) AS BIGINT), 1)
              AS customer_lifetime
  FROM g
)
SELECT customer_id, total_price, avg_sales, transaction_count, first_purchase, last_purchase,
       CAST(month(first_purchase) AS INTEGER) AS month, CAST(year(first_purchase) AS INTEGER) AS year,
       CAST(customer_lifetime AS BIGINT) AS customer_lifetime,
       transaction_count / customer_lifetime AS purchase_frequency
FROM l
"""

STANDARDIZED_FEATURES_SQL = (
    "WITH f AS (" + CUSTOMER_FEATURES_SQL + """),
s AS (SELECT avg(total_price) AS m1, stddev_pop(total_price) AS s1,
             avg(transaction_count) AS m2, stddev_pop(transaction_count) AS s2 FROM f)
SELECT customer_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (total_price - m1) / s1 END AS z_total_price,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (transaction_count - m2) / s2 END AS z_transaction_count
FROM f, s
"""
)

FORECAST_MONTHS_SQL = (
    "WITH f AS (" + CUSTOMER_FEATURES_SQL + """),
a AS (SELECT make_date(max(year), max(month), 1) AS start FROM f)
SELECT last_day(start + to_months(i)) AS month_end,
       CAST(year(start + to_months(i)) AS INTEGER) AS year, CAST(month(start + to_months(i)) AS INTEGER) AS month
FROM a, range(12) r(i)
"""
)

CUSTOMER_VALUE_DECILES_SQL = (
    "WITH f AS (" + CUSTOMER_FEATURES_SQL + """),
q AS (
  SELECT quantile_cont(total_price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS tp,
         quantile_cont(transaction_count, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS tc
  FROM f
)
SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS p, unnest(tp) AS total_price,
       unnest(tc) AS transaction_count
FROM q
"""
)


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.customer_features(read_table(spark, tables_dir, "sales_fact"), read_table(spark, tables_dir, "time_dimension"))


def kept_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table written once to the shared work folder and read back for every later step."""
    path = f"{runtime.new_work_dir(spark, 'features')}/customer_features"
    features(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per customer from the stored facts."""
    return features(spark, tables_dir)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of spend and line count."""
    f = features(spark, tables_dir)
    return mining.Scaler.fit(f).transform(f)


def elbow_curve(spark: SparkSession, tables_dir: str, seed: int = mining.SEED) -> DataFrame:
    """Within-cluster sum of squares for k = 1..9 on the standardized features."""
    rows = mining.elbow(kept_features(spark, tables_dir), seed=seed)
    return spark.createDataFrame(rows, "k int, inertia double")


@dataclass
class Segmentation:
    features: DataFrame
    model: SegmentModel
    segments: DataFrame


def segmentation(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = mining.SEED) -> Segmentation:
    f = kept_features(spark, tables_dir)
    model = mining.fit_segments(f, k, seed)
    return Segmentation(f, model, model.assign(f))


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = mining.SEED) -> DataFrame:
    """Every customer's k-means segment (numbered by ascending mean spend)."""
    return segmentation(spark, tables_dir, k, seed).segments.select("customer_id", "segment")


def segment_summary(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = mining.SEED) -> DataFrame:
    """Per segment: mean spend, line count, purchase frequency and size."""
    s = segmentation(spark, tables_dir, k, seed)
    return mining.segment_summary(s.features, s.segments)


def segment_centres(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = mining.SEED) -> DataFrame:
    """Segment centres in original units of spend and line count."""
    s = segmentation(spark, tables_dir, k, seed)
    return mining.segment_centres(s.features, s.segments, s.model.scaler)


@dataclass
class Regression:
    features: DataFrame
    split: DataFrame
    model: LinearRegressionModel
    predictions: DataFrame


def regression(spark: SparkSession, tables_dir: str, test_size: float = 0.3, seed: int = mining.SEED) -> Regression:
    f = kept_features(spark, tables_dir)
    split = mining.holdout_split(f, test_size, seed)
    rows = mining.regression_rows(f, split)
    model = mining.fit_regression(rows.where(~F.col("is_test")))
    predictions = mining.predict(model, rows.where(F.col("is_test"))).select(
        "customer_id", F.col(mining.TARGET).alias("actual"), "predicted"
    )
    return Regression(f, split, model, predictions)


def holdout_split(spark: SparkSession, tables_dir: str, test_size: float = 0.3, seed: int = mining.SEED) -> DataFrame:
    """Seeded 70/30 split of customers, exactly ceil(0.3 n) test rows."""
    return mining.holdout_split(features(spark, tables_dir), test_size, seed)


def sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of spend on six features, fitted on the training customers."""
    r = regression(spark, tables_dir)
    return spark.createDataFrame(mining.coefficients(r.model), "term string, coefficient double")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted spend of each held-out customer."""
    return regression(spark, tables_dir).predictions


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test MSE and R² of the spend regression, with the range of actual values."""
    return mining.regression_metrics(regression(spark, tables_dir).predictions)


def forecast_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve month-ends of the forecast horizon, from the anchor month on."""
    return mining.forecast_months(features(spark, tables_dir))


def spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted spend of an average customer first buying in each forecast month."""
    r = regression(spark, tables_dir)
    return mining.spend_forecast(r.features, r.model)


def report(segments: DataFrame, summary: DataFrame, metrics: DataFrame) -> DataFrame:
    """The mining summary in long form: (section, segment, metric, value)."""
    count = segments.agg(F.count_distinct("segment").cast("double").alias("value")).select(
        F.lit("segments").alias("section"), F.lit(None).cast("int").alias("segment"),
        F.lit("count").alias("metric"), "value",
    )
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("sizes").alias("section"), "segment", F.lit("customers").alias("metric"), "value"
    )
    stacked = summary.select(
        "segment",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("total_price", "transaction_count", "purchase_frequency")
                ]
            )
        ).alias("_m"),
    ).select(F.lit("summary").alias("section"), "segment", "_m.metric", "_m.value")
    prediction = metrics.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mse", "r2")])).alias("_m")
    ).select(F.lit("prediction").alias("section"), F.lit(None).cast("int").alias("segment"), "_m.metric", "_m.value")
    return count.unionByName(sizes).unionByName(stacked).unionByName(prediction)


def mining_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment count and sizes, segment means, and the regression's test error, in long form."""
    s = segmentation(spark, tables_dir)
    r = regression(spark, tables_dir)
    return report(s.segments, mining.segment_summary(s.features, s.segments), mining.regression_metrics(r.predictions))


def mining_run(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = mining.SEED) -> DataFrame:
    """The whole mining job in one run over one kept feature table.

    Writes every result table (features, elbow, segments, summary, centres, split, predictions,
    forecast, report, model) under a fresh work folder and returns the report, extended with
    the elbow curve and the forecast in the same long form.
    """
    work = runtime.new_work_dir(spark, "mining")
    f_path = f"{work}/customer_features"
    features(spark, tables_dir).write.mode("overwrite").parquet(f_path)
    f = spark.read.parquet(f_path)
    scaler, fitted = mining.fit_partitions(f, [*mining.ELBOW_KS, k], seed)
    elbow_rows = [(tried, fitted[tried][1]) for tried in mining.ELBOW_KS if tried in fitted]
    model = mining.segment_model(scaler, fitted[k if k in fitted else max(fitted)][0])
    model.save(spark, f"{work}/segment_model")
    segments = model.assign(f)
    segments.write.mode("overwrite").parquet(f"{work}/customer_segments")
    segments = spark.read.parquet(f"{work}/customer_segments")
    summary = mining.segment_summary(f, segments)
    mining.segment_centres(f, segments, model.scaler).write.mode("overwrite").parquet(f"{work}/segment_centres")
    split = mining.holdout_split(f, 0.3, seed)
    split.write.mode("overwrite").parquet(f"{work}/holdout_split")
    rows = mining.regression_rows(f, spark.read.parquet(f"{work}/holdout_split"))
    reg = mining.fit_regression(rows.where(~F.col("is_test")))
    predictions = mining.predict(reg, rows.where(F.col("is_test"))).select(
        "customer_id", F.col(mining.TARGET).alias("actual"), "predicted"
    )
    predictions.write.mode("overwrite").parquet(f"{work}/holdout_predictions")
    metrics = mining.regression_metrics(spark.read.parquet(f"{work}/holdout_predictions"))
    forecast = mining.spend_forecast(f, reg)
    forecast.write.mode("overwrite").parquet(f"{work}/spend_forecast")
    out = report(segments, summary, metrics)
    elbow_df = spark.createDataFrame(elbow_rows, "k int, inertia double").select(
        F.lit("elbow").alias("section"), F.col("k").alias("segment"), F.lit("inertia").alias("metric"),
        F.col("inertia").alias("value"),
    )
    fc = spark.read.parquet(f"{work}/spend_forecast").select(
        F.lit("forecast").alias("section"), F.col("month").alias("segment"),
        F.format_string("%04d-%02d", "year", "month").alias("metric"), F.col("predicted_sales").alias("value"),
    )
    out = out.unionByName(elbow_df).unionByName(fc)
    out.write.mode("overwrite").parquet(f"{work}/mining_report")
    return spark.read.parquet(f"{work}/mining_report")


def refresh_segments(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Re-assign every customer to stored segment centres, with the stored scaling, without refitting.

    With ``model_path`` the model saved by an earlier segmentation is used; otherwise one is
    fitted on the facts dated before the latest month and saved first, so the refresh shows how
    customers move once that month's facts arrive.
    """
    current = features(spark, tables_dir)
    if model_path is None:
        fact = read_table(spark, tables_dir, "sales_fact")
        times = read_table(spark, tables_dir, "time_dimension")
        last_month = times.join(fact.select("time_id").distinct(), "time_id", "left_semi").agg(
            F.max(F.trunc(F.to_date("invoice_date"), "month")).alias("_m")
        )
        earlier_times = times.crossJoin(F.broadcast(last_month)).where(F.to_date("invoice_date") < F.col("_m")).drop("_m")
        earlier = mining.customer_features(fact, earlier_times)
        if earlier.isEmpty():
            earlier = current
        model_path = f"{runtime.new_work_dir(spark, 'segments')}/segment_model"
        mining.fit_segments(earlier).save(spark, model_path)
    return SegmentModel.load(spark, model_path).assign(current)


def refresh_segments_drift(spark: SparkSession, tables_dir: str, seed: int = mining.SEED) -> DataFrame:
    """How many customers move between the segments of the stored model and those of a refit on current facts.

    The stored model has one row per segment; the refit looks for as many segments.
    """
    path = f"{runtime.new_work_dir(spark, 'drift')}/customer_features"
    features(spark, tables_dir).write.parquet(path)
    current = spark.read.parquet(path)
    stored = read_table(spark, tables_dir, "segment_model").collect()
    refit = mining.fit_segments(current, len(stored), seed).assign(current)
    return mining.segment_drift(mining.nearest_stored_segment(current, stored), refit)


def customer_value_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated deciles of customer spend and line count."""
    return mining.quantile_table(features(spark, tables_dir), ("total_price", "transaction_count"), DECILES)


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of customer spend from a bounded-memory sketch."""
    f = features(spark, tables_dir)
    q = f.agg(F.percentile_approx("total_price", list(SPEND_PERCENTILES), APPROX_ACCURACY).alias("_q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in SPEND_PERCENTILES]).alias("p"), F.col("_q").alias("value"))).alias("_r")
    ).select(F.col("_r.p").alias("p"), F.col("_r.value").alias("value"))
