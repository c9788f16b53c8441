"""Slow-moving products and codes typed differently, against plain Python on small rows."""

import datetime as dt
import random

import numpy as np
import pytest

from tillroll.operators import approx, articles, linking, slow_demand


def day(text):
    return dt.date.fromisoformat(text)


def croston(sales, first, before, a=0.1):
    size = gap = last = None
    for date, units in sorted(sales):
        number = (date - first).days + 1
        if date >= before:
            break
        if size is None:
            size, gap = units, number
        else:
            size, gap = size + a * (units - size), gap + a * (number - last - gap)
        last = number
    return 0.0 if size is None else (1 - a / 2) * size / gap


def test_slow_forecast_follows_the_method_by_hand(spark):
    rng = random.Random(3)
    sales = {c: {day("2011-01-03") + dt.timedelta(days=rng.randrange(230)): rng.randrange(1, 9) for _ in range(n)}
             for c, n in {"A": 6, "B": 30}.items()}
    sales["A"][day("2011-01-03")], sales["B"][day("2011-08-20")], sales["C"] = 4, 2, {day("2011-08-21"): 5}
    rows = [(c, d, u) for c, dates in sales.items() for d, u in dates.items()]
    found = {r.stockcode: r for r in slow_demand.slow_forecast(spark.createDataFrame(rows, "stockcode string, date date, units long")).collect()}
    first, tests = day("2011-01-01"), [(day("2011-06-01"), 30), (day("2011-07-01"), 31), (day("2011-08-01"), 31)]
    for code, dates in sales.items():
        monthly = [sum(u for d, u in dates.items() if d.month == m) for m in range(1, 9)]
        errors, trend_errors = [], []
        for month, length in tests:
            errors.append(abs(croston(dates.items(), first, month) * length - monthly[month.month - 1]))
            past = np.arange(month.month)
            terms = np.column_stack([past**0, past / 12, np.sin(2 * np.pi * (past + 1) / 12), np.cos(2 * np.pi * (past + 1) / 12)])
            fit = np.linalg.lstsq(terms[:-1], np.array(monthly[: month.month - 1], float), rcond=None)[0]
            trend_errors.append(abs(terms[-1] @ fit - monthly[month.month - 1]))
        assert found[code].sale_days == len(dates)
        assert found[code].predicted_units == pytest.approx(30 * croston(dates.items(), first, day("2011-09-01")))
        assert found[code].error == pytest.approx(np.mean(errors))
        assert found[code].trend_error == pytest.approx(np.mean(trend_errors))


def test_short_histories_have_no_errors(spark):
    schema = "stockcode string, date date, units long"
    short = slow_demand.slow_forecast(spark.createDataFrame([("A", day("2011-01-31"), 2), ("A", day("2011-06-30"), 2)], schema))
    (row,) = short.collect()
    assert (row.error, row.trend_error) == (None, None) and row.predicted_units > 0
    assert slow_demand.slow_forecast(spark.createDataFrame([], schema)).isEmpty()


def one_slip(a, b):
    if "".join(filter(str.isdigit, a)) != "".join(filter(str.isdigit, b)):
        return False
    alphabet = set(b)
    cut = {a[:i] + a[i + 1:] for i in range(len(a))}
    put = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in alphabet}
    new = {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in alphabet}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in cut | put | new | swapped


def test_slips_equal_brute_force(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choice("ab3") for _ in range(rng.randrange(1, 7))) for _ in range(250)} | {"é😀 mug", "😀é mug"})
    found = articles.slips(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {tuple(r) for r in found} == {(a, b) for a in texts for b in texts if a < b and one_slip(a, b)}
    assert len(found) == len(set(found))


def test_codes_of_one_article(spark):
    rows = [("10", "Red Mug"), ("11", " red  mug"), ("12", "RED MGU "), ("20", "Set/3 Cups"), ("21", "Set/4 Cups"), ("85a", None),
            ("85A", "Blue Jug"), ("85A", "Bleu Jug"), ("90", "  "), ("91", ""), ("92", None), (None, "Red Mug"), ("99", "blue jugs")]
    found = articles.same_articles(spark.createDataFrame(rows, "stockcode string, description string")).collect()
    assert sorted(map(tuple, found)) == [("10", "10", 3), ("11", "10", 3), ("12", "10", 3),
                                         ("85A", "85A", 3), ("85a", "85A", 3), ("99", "85A", 3)]


def test_long_chains_are_one_group(spark):
    order = list(range(200))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(300, 301), (302, 302), (None, 1)]
    found = linking.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(200)] + [(300, 300), (301, 300)]


def test_ranges_count_returning_customers_once(spark):
    facts = spark.createDataFrame([(c, t, k) for t in (1, 2, 3) for k in (1, 2) for c in range(t * 10, t * 10 + 15)] * 2,
                                  "customer_id long, time_id long, country_id long")
    times = spark.createDataFrame([(t, dt.datetime(2011, t, 5)) for t in (1, 2, 3)], "time_id long, invoice_date timestamp_ntz")
    countries = spark.createDataFrame([(1, "France"), (2, "Spain")], "country_id long, country string")
    ranges = [(day("2011-01-05"), day("2011-02-05")), (day("2011-02-05"), day("2011-02-05")), (day("2011-02-06"), day("2011-12-31")),
              (day("2012-01-01"), day("2012-01-31")), (day("2011-01-05"), day("2011-02-05"))]
    found = approx.customers_in_ranges(approx.daily_customers(facts, times, countries), ranges).collect()
    counts = {(r.date_from, r.date_to, r.country): r.customers for r in found}
    assert len(found) == len(counts) == 9
    assert [counts[(*r, "All")] for r in ranges[:3]] == [25, 15, 15]
    assert counts[(*ranges[0], "Spain")] == 25
