import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import AS_OF
from tests.lines import raw_lines
from tillroll.operators import products

PRODUCTS = [(1, "A", "a", 1.0), (2, "A", "a again", 1.0), (3, "B", "b", 1.0), (4, "C", "c", 1.0)]


def test_returns_take_the_latest_sale_that_fits(spark):
    day = "2011-05-{:02d} 10:00:00".format
    lines = raw_lines(spark, [
        {"Quantity": 5, "InvoiceDate": day(1), "UnitPrice": 2.0},
        {"Quantity": 5, "InvoiceDate": day(2), "UnitPrice": 3.0},
        {"Quantity": 5, "InvoiceDate": day(2), "UnitPrice": 4.0},
        {"Quantity": 1, "InvoiceDate": day(3), "UnitPrice": 9.0},  # too few units
        {"Quantity": 5, "InvoiceDate": day(5), "UnitPrice": 9.0},  # after the return
        {"Quantity": -2, "InvoiceDate": day(4), "InvoiceNo": "C1"},
        {"Quantity": -2, "InvoiceDate": day(4), "InvoiceNo": "C1"},  # keyed twice
        {"Quantity": -6, "InvoiceDate": day(4), "InvoiceNo": "C2"},
        {"Quantity": -1, "InvoiceDate": day(4), "StockCode": "other"},
        {"Quantity": None}, {"Quantity": -1, "CustomerID": None}, {"Quantity": -1, "InvoiceDate": "junk"},
    ])
    got = sorted(map(tuple, products.match_returns(lines, AS_OF).collect()))
    assert got == [(5, 20001, "10001", 2, 1, 6.0), (7, 20001, "10001", 6, None, None), (8, 20001, "other", 1, None, None)]


def test_forecast_is_the_least_squares_fit(spark):
    months = [dt.date(2010 + (11 + i) // 12, (11 + i) % 12 + 1, 1) for i in range(9)]
    units = [5, 0, 0, 8, 2, 0, 1, 7, 3]
    demand = spark.createDataFrame(
        [("A", m, u, float(2 * u)) for m, u in zip(months, units) if u] + [("B", months[1], 4, 1.0)],
        "stockcode string, month date, units long, revenue double")
    got = {r.month: r for r in products.demand_forecast(demand).where("stockcode = 'A'").collect()}

    def terms(m):
        angle = 2 * np.pi * m.month / 12
        return [1.0, m.year + (m.month - 1) / 12, np.sin(angle), np.cos(angle)]

    fit = np.linalg.lstsq(np.array([terms(m) for m in months]), np.array(units, float), rcond=None)[0]
    assert min(got) == dt.date(2011, 9, 1) and max(got) == dt.date(2012, 8, 1)
    for month, row in got.items():
        assert row.predicted_units == pytest.approx(float(np.dot(terms(month), fit)), abs=1e-6)
        assert row.predicted_revenue == pytest.approx(2 * row.predicted_units, abs=1e-6)


def test_no_forecast_from_three_months(spark):
    rows = [("A", dt.date(2011, m, 1), 1, 1.0) for m in (1, 3)]
    schema = "stockcode string, month date, units long, revenue double"
    assert products.demand_forecast(spark.createDataFrame(rows, schema)).count() == 0
    assert products.demand_forecast(spark.createDataFrame([], schema)).count() == 0
