"""Mining reports and the fact audit, with results worked out by hand from made-up rows."""

import datetime as dt

import numpy as np
import pytest

from tests.conftest import data_dir
from tillroll.operators import mining
from tillroll.plans import mining_jobs

DAY = dt.datetime(2011, 5, 1)


def test_forecast_applies_the_model_to_an_average_customer(spark):
    draw = np.random.default_rng(5)
    rows = [tuple(map(float, r)) for r in draw.uniform(1, 9, (40, len(mining.REGRESSORS)))]
    spent = [(*r, 2 * r[0] + 3 * r[1] + 1) for r in rows]
    model = mining.fit_regression(spark.createDataFrame(spent, [*mining.REGRESSORS, mining.TARGET]))
    customers = spark.createDataFrame(
        [(10.0, 2, 0.5, 2010, 11), (20.0, 4, 0.5, 2011, 3)],
        "avg_sales double, transaction_count long, purchase_frequency double, year int, month int")
    got = mining.spend_forecast(customers, model).collect()
    # The largest year and the largest month are taken apart, so the horizon starts in November 2011.
    assert sorted((r.year, r.month) for r in got) == [(2011, 11), (2011, 12), *[(2012, m) for m in range(1, 11)]]
    assert [r.predicted_sales for r in got] == pytest.approx([2 * 15 + 3 * 3 + 1] * 12)


def test_report_lists_sizes_means_and_error(spark):
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "customer_id long, segment int")
    features = spark.createDataFrame(
        [(1, 10.0, 1, 0.5), (2, 20.0, 3, 1.5), (3, 90.0, 8, 4.0)],
        "customer_id long, total_price double, transaction_count long, purchase_frequency double")
    predictions = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 5.0)], "actual double, predicted double")
    got = mining_jobs.report(segments, mining.segment_summary(features, segments), mining.regression_metrics(predictions))
    assert {tuple(r)[:3]: r.value for r in got.collect()} == {
        ("segments", None, "count"): 2.0, ("sizes", 0, "customers"): 2.0, ("sizes", 1, "customers"): 1.0,
        ("summary", 0, "total_price"): 15.0, ("summary", 0, "transaction_count"): 2.0, ("summary", 0, "purchase_frequency"): 1.0,
        ("summary", 1, "total_price"): 90.0, ("summary", 1, "transaction_count"): 8.0, ("summary", 1, "purchase_frequency"): 4.0,
        # One error of 1 in three rows; the actual values vary by 8 / 3.
        ("prediction", None, "mse"): pytest.approx(1 / 3), ("prediction", None, "r2"): pytest.approx(7 / 8)}


def test_whole_run_agrees_with_its_parts(spark):
    tables = data_dir("sf0.001")
    run = {(r.section, r.segment, r.metric): r.value for r in mining_jobs.mining_run(spark, tables).collect()}
    elbow = {("elbow", r.k, "inertia"): r.inertia for r in mining_jobs.elbow_curve(spark, tables).collect()}
    assert {k: v for k, v in run.items() if k[0] == "elbow"} == pytest.approx(elbow)
    parts = {(r.section, r.segment, r.metric): r.value for r in mining_jobs.mining_report(spark, tables).collect()}
    assert {k: v for k, v in run.items() if k[0] not in ("elbow", "forecast")} == pytest.approx(parts)
    assert sum(k[0] == "forecast" for k in run) == 12
