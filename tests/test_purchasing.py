"""Expected purchases: published figures, recovered parameters, and buying days worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import purchasing
from tillroll.operators.purchasing import PurchaseModel
from tillroll.plans import customer_jobs


def simulated(model, customers, seed):
    """Customers who buy by the model's own rules, watched for between 100 and 400 days."""
    rng = np.random.default_rng(seed)
    rows = []
    for age in rng.uniform(100, 400, customers):
        rate, leaving = rng.gamma(model.rate_shape, 1 / model.rate_scale), rng.beta(model.leave, model.stay)
        repeats, recency = 0, 0.0
        while (following := recency + rng.exponential(1 / rate)) <= age:
            repeats, recency = repeats + 1, following
            if rng.random() < leaving:
                break
        rows.append((repeats, float(recency), float(age)))
    return rows


def test_expected_purchases_match_published_figure():
    # Fader, Hardie and Lee (2005), in weeks: a customer with two repeats by week 30.43 of 38.86.
    model = PurchaseModel(0.243, 4.414, 0.793, 2.426)
    expected = purchasing.expected_purchases(model, np.array([2.0]), np.array([30.43]), np.array([38.86]), 39)
    assert expected[0] == pytest.approx(1.226, abs=2e-3)


def test_both_forms_of_the_expectation_meet():
    figures = np.array([3.0]), np.array([50.0]), np.array([90.0])
    below, above = (purchasing.expected_purchases(PurchaseModel(1.0, 40.0, a, 6.0), *figures, 60) for a in (4.999999, 5.000001))
    assert below == pytest.approx(above, rel=1e-5)


def test_planted_parameters_are_recovered(spark):
    planted = PurchaseModel(0.8, 40.0, 0.9, 3.0)
    figures = spark.createDataFrame(simulated(planted, 20_000, 5), "repeats long, recency double, age double")
    fitted = purchasing.fit_purchases(figures)
    assert fitted == pytest.approx(planted, rel=0.2)
    assert fitted.leave / (fitted.leave + fitted.stay) == pytest.approx(0.9 / 3.9, rel=0.08)
    local = np.array(figures.collect(), dtype=float).T
    near = np.array(fitted) * np.exp(np.vstack([np.zeros(4), 0.02 * np.eye(4), -0.02 * np.eye(4)]))
    totals = purchasing.log_likelihood(*local, near).sum(axis=1)
    assert totals.argmax() == 0


def test_figures_count_buying_days_up_to_the_cutoff(spark):
    bought = {1: ["2011-01-01", "2011-01-11", "2011-02-10"], 2: ["2011-01-31"], 3: ["2011-02-01"]}
    rows = [(c, dt.date.fromisoformat(d), 6.0) for c, dates in bought.items() for d in dates]
    days = spark.createDataFrame(rows, "customer_id long, invoice_date date, total_price double")
    found = purchasing.purchase_figures(days, F.lit(dt.date(2011, 1, 31)))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 10, 30, 6.0, 1), (2, 0, 0, 0, 6.0, 0)]


def test_held_out_days_are_predicted(spark):
    rows = customer_jobs.expected_customer_value(spark, data_dir("sf0.01")).collect()
    expected, actual = sum(r.expected_days for r in rows), sum(r.actual_days for r in rows)
    assert expected == pytest.approx(actual, rel=0.5)
    assert min(r.expected_days for r in rows) >= 0
