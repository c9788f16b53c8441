"""Price history, retention curves and monthly storage on rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import AS_OF, data_dir
from tests.lines import raw_lines
from tests.warehouse import ts
from tillroll import runtime
from tillroll.operators import lifetimes, prices
from tillroll.operators.cleaning import with_sale_columns
from tillroll.operators.sales import Selection, filter_sales
from tillroll.plans import dashboard_jobs, monthly_jobs
from tillroll.sources import monthly


def day(text):
    return dt.date.fromisoformat(text)


def test_a_price_that_returns_starts_a_new_period(spark):
    sales = [("2011-05-01", 1.0, 2), ("2011-05-01", 1.0, 1), ("2011-05-01", 3.0, 1), ("2011-05-09", 1.0, 1),
             ("2011-06-02", 2.0, 1), ("2011-06-02", 1.5, 4), ("2011-08-01", 1.0, 1)]
    rows = [(i, "500001", "A", "Mug", q, ts(f"{d} 10:00:00"), p, 1, "France") for i, (d, p, q) in enumerate(sales)]
    clean = with_sale_columns(spark.createDataFrame(
        rows, "row_id long, InvoiceNo string, StockCode string, Description string, Quantity long, "
        "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, Country string"))
    periods = prices.price_periods(clean)
    assert sorted(map(tuple, periods.collect())) == [
        ("A", day("2011-05-01"), day("2011-06-02"), 1.0, 4, 7.0, 5.0),
        ("A", day("2011-06-02"), day("2011-08-01"), 2.0, 2, 8.0, 10.0),
        ("A", day("2011-08-01"), None, 1.0, 1, 1.0, 1.0),
    ]
    asked = ["2011-04-30", "2011-05-01", "2011-06-01", "2011-06-02", "2011-07-31", "2011-08-01", "2019-12-31", "2099-01-01"]
    lines = [{"StockCode": "A", "Quantity": 2, "UnitPrice": None, "InvoiceDate": f"{d} 23:59:59"} for d in asked]
    lines += [{"StockCode": "B", "UnitPrice": 0.0}, {"StockCode": "A", "UnitPrice": 5.0}, {"StockCode": None, "UnitPrice": -1.0}]
    found = {r["row_id"]: r["value"] for r in prices.unpriced_sales(raw_lines(spark, lines), periods, AS_OF).collect()}
    assert found == {0: None, 1: 2.0, 2: 2.0, 3: 4.0, 4: 4.0, 5: 2.0, 6: 2.0, 8: None}


def test_customers_still_active_do_not_count_as_lost(spark):
    # Of five customers who start in January, one leaves after it, one after March, and three buy until the end or shortly before.
    months = {1: ["01"], 2: ["01", "03"], 3: ["01", "06"], 4: ["01", "05"], 5: ["01", "06", "06"], 6: ["05"]}
    rows = [(c, day(f"2011-{m}-15")) for c, held in months.items() for m in held]
    curve = lifetimes.retention_curves(spark.createDataFrame(rows, "customer_id long, invoice_date date"), gap=3).collect()
    january = [tuple(r)[1:] for r in sorted(curve) if r["cohort"] == day("2011-01-01")]
    assert [r[:3] for r in january] == [(0, 5, 1), (1, 4, 0), (2, 4, 1), (3, 3, 0), (4, 3, 0), (5, 2, 0)]
    assert [r[3] for r in january] == pytest.approx([0.8, 0.8, 0.6, 0.6, 0.6, 0.6])
    assert [tuple(r) for r in curve if r["cohort"] == day("2011-05-01")] == [(day("2011-05-01"), 0, 1, 0, 1.0)]


def test_a_load_replaces_only_the_months_it_changes(spark):
    tables = data_dir("sf0.001")
    target = f"{runtime.new_work_dir(spark, 'test')}/sales"
    view = dashboard_jobs.view(spark, tables)
    rows = monthly_jobs.store_sales_by_month(spark, tables, target=target).collect()
    assert sum(r["rows_before"] for r in rows) == view.count()
    assert all(r["rows_before"] == r["rows_after"] for r in rows if not r["replaced"])
    assert all(r["rows_before"] < r["rows_after"] for r in rows if r["replaced"])
    assert {r["replaced"] for r in rows} == {True, False}
    stored = monthly.read_months(spark, target, view)
    selection = Selection(date_from=day("2011-02-10"), date_to=day("2011-03-05"))
    selected = monthly.select_sales(stored, selection)
    expected = filter_sales(view, selection)
    assert selected.count() == expected.count() > 0 and selected.exceptAll(expected).count() == 0
    read = {os.path.basename(os.path.dirname(f)) for f in selected.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {"sale_month=2011-02-01", "sale_month=2011-03-01"}
