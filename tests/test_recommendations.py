"""Recommendations of product codes (purchases made up for the tests, but for the held-out invoices)."""

import numpy as np

from tests.conftest import data_dir
from tillroll import runtime
from tillroll.operators import recommendations
from tillroll.plans.customer_jobs import customer_recommendations

PAIRS = "customer_id long, stockcode string"


def _advice(spark, pairs, codes, n):
    bought = spark.createDataFrame(pairs, PAIRS)
    numbered = recommendations.numbered_codes(bought, spark.createDataFrame([(c,) for c in codes], "stockcode string"))
    return recommendations.recommend(bought, numbered, n).collect()


def test_customers_get_codes_of_their_own_group(spark):
    draw = np.random.default_rng(3)
    groups, members, codes = 5, 60, 30
    pairs = [(g * members + c, f"{g}-{code:02d}") for g in range(groups) for c in range(members)
             for code in draw.choice(codes, draw.integers(3, 18), replace=False)]
    rows = _advice(spark, pairs, sorted({code for _, code in pairs}), 10)
    assert len(rows) == groups * members * 10
    assert not {(r.customer_id, r.stockcode) for r in rows} & set(pairs)
    own = [r.stockcode.startswith(f"{r.customer_id // members}-") for r in rows]
    assert np.mean(own) >= 0.95
    best = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r["rank"])):
        assert r.score <= best.get(r.customer_id, np.inf)
        best[r.customer_id] = r.score


def test_fewer_rows_only_where_fewer_codes_are_left(spark):
    pairs = [(1, "A"), (1, "B"), (1, "C"), (2, "A"), (3, "A"), (3, "B")]
    rows = _advice(spark, pairs, ["A", "B", "C", "never sold", None], 3)
    found = {c: [r.stockcode for r in sorted(rows, key=lambda r: r["rank"]) if r.customer_id == c] for c in (1, 2, 3)}
    assert found[1] == ["never sold"]
    assert sorted(found[2]) == ["B", "C", "never sold"] and sorted(found[3]) == ["C", "never sold"]
    assert _advice(spark, [], ["A"], 3) == []


def test_blocks_of_codes_give_the_same_rows(spark, monkeypatch):
    pairs = [(c, str(code)) for c in range(12) for code in range(20) if (c * code) % 3 == 0 or code % 5 == c % 5]
    codes = sorted({code for _, code in pairs})
    whole = sorted(map(tuple, _advice(spark, pairs, codes, 4)))
    monkeypatch.setattr(recommendations, "CODES_PER_PASS", 7)
    monkeypatch.setattr(recommendations, "CODES_AT_ONCE", 3)
    monkeypatch.setattr(recommendations, "CUSTOMERS_AT_ONCE", 5)
    assert sorted(map(tuple, _advice(spark, pairs, codes, 4))) == whole


def test_last_invoice_is_hidden(spark):
    rows = [(1, "A", "i1", 1), (1, "A", "i2", 2), (1, "B", "i2", 2), (2, "A", "i3", 1), (1, "C", None, 9)]
    purchases = spark.createDataFrame(rows, PAIRS + ", invoice_no string, time_id long")
    earlier, hidden = recommendations.without_last_invoice(purchases)
    assert sorted(map(tuple, earlier.collect())) == [(1, "A"), (1, "C"), (2, "A")]
    assert list(map(tuple, hidden.collect())) == [(1, "B")]


def test_as_good_as_best_sellers_on_hidden_invoices(spark):
    target = runtime.new_work_dir(spark, "advice")
    rows = customer_recommendations(spark, data_dir("sf0.1"), target=target)
    report = spark.read.parquet(f"{target}/holdout_report").first()
    assert report.best_sellers > 0 and report.recommended >= 0.9 * report.best_sellers
    again = customer_recommendations(spark, data_dir("sf0.1"))
    assert rows.count() == again.count() and rows.exceptAll(again).count() == 0
