import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import AS_OF
from tillroll.functions import dates, money, text
from tillroll.operators.keys import first_by_row


def test_title_case_examples():
    assert text.normalize_text("JACK'S T-LIGHT 3D") == "Jack'S T-Light 3D"
    assert text.normalize_text("CRÈME") == "Crème"
    assert text.normalize_text("\xa0 set/6 of\tTWO \n") == "Set/6 Of\tTwo"
    assert text.normalize_text("   ") == ""
    assert text.normalize_text("3d") == "3D"


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abcXYZ éÈçßÆø'-/3 \t\xa0?")), max_size=40))
def test_title_case_laws(s):
    once = text.normalize_text(s)
    assert text.normalize_text(once) == once
    # Upper-casing ß gives SS, so only text without it keeps its form under a change of case.
    if "ß" not in s:
        assert text.normalize_text(s.upper()) == text.normalize_text(s.lower())


def test_udf_and_builtin_agree(spark):
    # Made-up descriptions for the test: padding of several kinds, apostrophes, accents, digits.
    rows = [
        ("JACK'S T-LIGHT 3D\t",), (" crème brûlée SET/6 ",), ("",), (None,), ("  ",), ("ÉCOLE d'ÉTÉ",),
        ("x" * 2500 + " Y",), ("?",), ("broken 12 pcs",), ("mIxEd case",),
    ]
    df = spark.createDataFrame(rows, "d string")
    out = df.select(
        text.normalize_description(F.col("d")).alias("a"), text.normalize_description_expr(F.col("d")).alias("b")
    ).collect()
    for r in out:
        assert r["a"] == r["b"]


def test_date_parsing(spark):
    cases = [
        ("2011-12-09 12:50:00", dt.datetime(2011, 12, 9, 12, 50)),
        ("2011-12-09T12:50:00", dt.datetime(2011, 12, 9, 12, 50)),
        ("12/9/2011 9:05", dt.datetime(2011, 12, 9, 9, 5)),
        ("1/15/2011 12:30", dt.datetime(2011, 1, 15, 12, 30)),
        ("2011-13-45 25:61:00", None),
        ("1900-01-00 00:00:00", None),
        ("2011-02-30 10:00:00", None),
        ("2011-01-01 25:00:00", None),
        ("13/1/2011 10:00", None),
        ("2011-01-01", None),
        (" 2011-01-01 10:00:00", None),
        ("#VALUE!", None),
        ("not a date", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(dates.parse_invoice_ts(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_window_bounds(spark):
    values = ["junk", "2009-12-31 23:59:00", "2010-01-01 00:00:00", "2020-01-01 00:00:00", "2020-01-01T00:00:01"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    ts = dates.parse_invoice_ts(F.col("s"))
    got = [r[0] for r in df.select(dates.in_window(ts, AS_OF)).collect()]
    assert got == [False, False, True, True, False]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2011-01-02 10:00:00",)], "s string").select(dates.parse_invoice_ts(F.col("s")).alias("t"))
    row = df.select(*[c.alias(n) for n, c in dates.calendar_parts(F.col("t")).items()]).first()
    assert (row.InvoiceYear, row.InvoiceMonth, row.InvoiceDay, row.DayOfWeek, row.WeekOfYear) == (2011, 1, 2, 6, 52)


def test_order_size_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 50.0, 50.01, 500.0, 500.01)], "t double")
    assert [r[0] for r in df.select(money.order_size(F.col("t"))).collect()] == [None, "Small", "Medium", "Medium", "Large"]


def test_rounded_line_total_half_even_on_binary(spark):
    df = spark.createDataFrame([(1, 0.125), (1, 0.545), (1, 1.015), (3, 0.1)], "q long, p double")
    got = [r[0] for r in df.select(money.rounded_line_total(F.col("q"), F.col("p"))).collect()]
    assert got == [Decimal("0.12"), Decimal("0.55"), Decimal("1.01"), Decimal("0.30")]


def test_two_decimals(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (10.0,), (99.999,)], "v double")
    assert [r[0] for r in df.select(money.two_decimals(F.col("v"))).collect()] == ["1234.50", "0.12", "10.00", "100.00"]


def test_zone_free_instants(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 3, 27, 1, 30),)], "t timestamp_ntz")
    back = df.select(dates.instant_to_ntz(dates.ntz_to_instant(F.col("t")))).first()[0]
    assert back == dt.datetime(2011, 3, 27, 1, 30)


def test_dashboard_texts(spark):
    df = spark.createDataFrame([(1234.5, 1234)], "v double, n long")
    row = df.select(money.currency_text(F.col("v")), money.count_text(F.col("n"))).first()
    assert tuple(row) == ("$1,234.50", "1,234")


def test_split_first_keeps_first_by_order(spark):
    from tillroll.operators.keys import split_first

    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "c", 2), (1, "a", 5)], "k long, v string, row_id long")
    accepted, rejected = split_first(df, ["k"])
    assert sorted((r.k, r.v) for r in accepted.collect()) == [(1, "b"), (2, "c")]
    assert sorted((r.row_id, r.reason) for r in rejected.collect()) == [(3, "duplicate key"), (5, "duplicate key")]


def test_first_by_row_sorts_only_distinct_values(spark):
    rows = spark.createDataFrame([(3, "a", "x"), (1, "a", "y"), (2, "a", "x"), (4, "b", None)], "row_id long, k string, v string")
    first = first_by_row(rows, ["k"], ["v"])
    assert sorted(map(tuple, first.collect())) == [("a", 1, "y"), ("b", 4, None)]
    below = first._jdf.queryExecution().sparkPlan().toString().split("HashAggregate", 1)
    assert len(below) == 2 and "SortAggregate" not in below[1]


def test_blank_text(spark):
    texts = ["", " ", "\n", "\u3000\t\r\n", " a", "a\n", "\u200b", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text.is_blank(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, True, True, False, False, False, None]


def test_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 2011-03-13 02:30 doesn't exist there
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2011-03-13 02:30:00.25' AS t").select(
            F.unix_micros(dates.ntz_to_instant(F.col("t"))).alias("micros"),
            (dates.instant_to_ntz(dates.ntz_to_instant(F.col("t"))) == F.col("t")).alias("back"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["micros"], row["back"]) == (1_299_983_400_250_000, True)


def test_a_date_with_a_trailing_newline_is_not_a_date(spark):
    cells = spark.createDataFrame([("2011-05-01 10:00:00\n",), ("5/1/2011 10:00\n",), ("5/1/2011 10:00",)], "c string")
    assert [r[0] is None for r in cells.select(dates.parse_invoice_ts(F.col("c"))).collect()] == [True, True, False]


def test_title_case_is_stable_for_dotted_capital_i(spark):
    assert text.title_case_text("AİB") == text.title_case_text(text.title_case_text("AİB")) == "Aib"
    assert spark.createDataFrame([("AİB",)], "c string").select(text.title_case(F.col("c"))).first()[0] == "Aib"
