import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import mining
from tillroll.plans import mining_jobs


def features_of(spark, points):
    """Customer features with given (total_price, transaction_count); other columns filled in."""
    rows = [(i + 1, float(tp), tp / max(tc, 1), int(tc), 1.0, 3, 2011) for i, (tp, tc) in enumerate(points)]
    return spark.createDataFrame(
        rows, "customer_id long, total_price double, avg_sales double, transaction_count long, "
              "purchase_frequency double, month int, year int")


def test_standardize_population_sd(spark):
    f = features_of(spark, [(1, 5), (2, 5), (3, 5), (10, 5)])
    scaler = mining.Scaler.fit(f)
    z = np.array([[r.z_total_price, r.z_transaction_count] for r in scaler.transform(f).collect()])
    assert z[:, 0].mean() == pytest.approx(0) and z[:, 0].var() == pytest.approx(1)
    assert (z[:, 1] == 0).all()


def _numpy_kmeans_best(points, k, restarts=10, seed=0):
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(restarts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(300):
            labels = ((points[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
            new = np.array([points[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(k)])
            if np.allclose(new, centres):
                break
            centres = new
        best = min(best, ((points - centres[labels]) ** 2).sum())
    return best


def test_elbow_and_segments_on_real_features(spark):
    f = mining_jobs.customer_features(spark, data_dir("sf0.01")).cache()
    z = mining.Scaler.fit(f).transform(f)
    pts = np.array([[r.z_total_price, r.z_transaction_count] for r in z.collect()])
    elbow = dict(mining.elbow(f))
    assert elbow[1] == pytest.approx((pts ** 2).sum())
    for k in (2, 3, 4):
        assert elbow[k] <= 1.05 * _numpy_kmeans_best(pts, k)
    model = mining.fit_segments(f, 3)
    seg = model.assign(f)
    labelled = f.join(seg, "customer_id")
    means = labelled.groupBy("segment").agg(F.avg("total_price").alias("m")).orderBy("segment").collect()
    assert [r.segment for r in means] == [0, 1, 2]
    assert [r.m for r in means] == sorted(r.m for r in means)
    # Stable partition: every point is nearest its own segment's mean.
    zl = z.join(seg, "customer_id").collect()
    centres = {}
    for s in (0, 1, 2):
        members = np.array([[r.z_total_price, r.z_transaction_count] for r in zl if r.segment == s])
        centres[s] = members.mean(0)
    for r in zl:
        p = np.array([r.z_total_price, r.z_transaction_count])
        d = {s: ((p - c) ** 2).sum() for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9


def test_planted_clusters_recovered(spark):
    rng = np.random.default_rng(1)
    groups = [(100, 5), (1000, 50), (5000, 300)]
    pts = [(tp + rng.normal(0, 1), tc + rng.normal(0, 0.1)) for tp, tc in groups for _ in range(20)]
    f = features_of(spark, pts)
    seg = {r.customer_id: r.segment for r in mining.fit_segments(f, 3).assign(f).collect()}
    assert [seg[i + 1] for i in range(60)] == [0] * 20 + [1] * 20 + [2] * 20


def test_holdout_split_exact_and_stable(spark):
    f = features_of(spark, [(i, i) for i in range(1, 12)])
    a = {r.customer_id: r.is_test for r in mining.holdout_split(f).collect()}
    b = {r.customer_id: r.is_test for r in mining.holdout_split(f.repartition(5)).collect()}
    assert sum(a.values()) == 4 and a == b
    ten = features_of(spark, [(i, i) for i in range(1, 11)])
    assert sum(r.is_test for r in mining.holdout_split(ten).collect()) == 3


def test_regression_matches_normal_equations(spark):
    r = mining_jobs.regression(spark, data_dir("sf0.01"))
    rows = mining.regression_rows(r.features, r.split).where(~F.col("is_test")).collect()
    x = np.array([[1.0] + [row[c] for c in mining.REGRESSORS] for row in rows])
    y = np.array([row.total_price for row in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    ours = np.array([mining.coefficients(r.model)[i][1] for i in range(7)])
    assert x @ ours == pytest.approx(fitted, rel=1e-6, abs=1e-3)
    preds = r.predictions.collect()
    metrics = mining.regression_metrics(r.predictions).first()
    actual = np.array([p.actual for p in preds])
    err = actual - np.array([p.predicted for p in preds])
    assert metrics.test_rows == len(preds)
    assert metrics.mse == pytest.approx((err ** 2).mean())
    assert metrics.r2 == pytest.approx(1 - (err ** 2).mean() / actual.var())


def test_forecast_anchor(spark):
    f = spark.createDataFrame([(1, 2010, 12), (2, 2011, 3)], "customer_id long, year int, month int")
    months = mining.forecast_months(f).collect()
    assert months[0].month_end == dt.date(2011, 12, 31) and months[-1].month_end == dt.date(2012, 11, 30)
    assert len(months) == 12


def test_refresh_uses_stored_model(spark, tmp_path):
    f = features_of(spark, [(100, 5), (110, 6), (1000, 50), (1100, 55), (5000, 300), (5100, 310)])
    model = mining.fit_segments(f, 3)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = mining.SegmentModel.load(spark, path)
    assert loaded == model
    moved = features_of(spark, [(100, 5), (110, 6), (1000, 50), (1100, 55), (5000, 300), (99999, 9999)])
    seg = {r.customer_id: r.segment for r in loaded.assign(moved).collect()}
    assert seg[6] == 2 and seg[1] == 0


def test_segments_use_all_customers_in_any_order(spark):
    ids = spark.range(30_000).withColumnRenamed("id", "customer_id")
    spread = F.pmod(F.xxhash64("customer_id"), F.lit(1000)) / 1000.0
    far = F.col("customer_id") < 6
    features = ids.select(
        "customer_id",
        F.when(far, 5000 + spread).when(F.col("customer_id") % 2 == 0, 100 + spread).otherwise(10 + spread).alias("total_price"),
        F.when(far, 400).when(F.col("customer_id") % 2 == 0, 30).otherwise(2).alias("transaction_count"),
    )

    def segments(rows):
        found = mining.fit_segments(rows, 3).assign(rows).collect()
        return sorted((r["customer_id"], r["segment"], round(r["distance"], 9)) for r in found)

    first = segments(features)
    assert {i for i, s, _ in first if s == 2} == set(range(6))
    assert first == segments(features.repartition(13).orderBy(F.desc("customer_id")))
