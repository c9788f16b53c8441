"""Invoices that are sent again with changes (all lines made up for the test)."""

import datetime as dt

from tests.conftest import AS_OF, data_dir
from tillroll.plans.correction_jobs import correct_stored_invoices
from tillroll.schemas import CORRECTION_LINES

DAY = dt.datetime(2011, 5, 1, 10)


def test_given_corrections(spark):
    for scale in ("sf0.001", "odd"):
        report = correct_stored_invoices(spark, data_dir(scale), AS_OF).collect()
        assert report and len({r.invoice_no for r in report}) == len(report)
