import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import approx
from tillroll.operators.cleaning import CleaningRun
from tillroll.plans import approx_jobs, dashboard_jobs, mining_jobs
from tillroll.sources.tables import read_invoice_lines, read_table


def test_distinct_customers_within_bounds(spark):
    d = data_dir("sf0.01")
    est = {(r.month, r.country): r.customers for r in approx_jobs.approx_distinct_customers(spark, d).collect()}
    view = dashboard_jobs.view(spark, d).withColumn("month", F.trunc("invoice_date", "month"))
    exact = {(r.month, r.country): r.n for r in view.groupBy("month", "country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n
        else:
            assert abs(est[key] - n) <= 0.05 * n


def _rank_ok(values, q, p, tol):
    values = np.sort(values)
    n = len(values)
    lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
    target = (n - 1) * p
    return q in values and (lo - tol * n <= target <= hi + tol * n)


def test_approx_fences_rank_error(spark):
    d = data_dir("sf0.01")
    fences = {r.column_name: r for r in approx_jobs.approx_iqr_fences(spark, d).collect()}
    run = CleaningRun(read_invoice_lines(spark, d))
    qty = np.array([r[0] for r in run.fence_input().select("Quantity").collect()], dtype=float)
    q = fences["Quantity"]
    assert _rank_ok(qty, q.q1, 0.25, 0.001) and _rank_ok(qty, q.q3, 0.75, 0.001)
    assert q.lower == q.q1 - 1.5 * (q.q3 - q.q1)
    inside = run.fence_input().where(F.col("Quantity").between(q.lower, q.upper))
    price = np.array([r[0] for r in inside.select("UnitPrice").collect()], dtype=float)
    p = fences["UnitPrice"]
    assert _rank_ok(price, p.q1, 0.25, 0.001) and _rank_ok(price, p.q3, 0.75, 0.001)


def test_spend_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    spend = np.array([r.total_price for r in mining_jobs.customer_features(spark, d).collect()])
    rows = mining_jobs.approx_spend_quantiles(spark, d).collect()
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        assert _rank_ok(spend, r.value, r.p, 0.01)


def test_sampled_kpis_seeded_and_whole_invoices(spark):
    d = data_dir("sf0.01")
    a = approx_jobs.sampled_sales_kpis(spark, d, fraction=0.2, seed=5).first()
    b = approx_jobs.sampled_sales_kpis(spark, d, fraction=0.2, seed=5).first()
    assert a == b and a.orders == a.sampled_invoices / 0.2
    view = dashboard_jobs.view(spark, d)
    sampled = view.where(approx.invoice_in_sample(0.2, 5))
    full_invoices = view.join(sampled.select("invoice_no").distinct(), "invoice_no", "left_semi")
    assert sampled.count() == full_invoices.count()


def test_top_products_exact_within_tolerance(spark):
    d = data_dir("sf0.01")
    got = approx_jobs.approx_top_products(spark, d).collect()
    exact = dashboard_jobs.top_products(spark, d).collect()
    assert [r.product_description for r in got] == [r.product_description for r in exact]
    assert [r.total_price for r in got] == pytest.approx([r.total_price for r in exact], rel=0.01)
