import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import AS_OF
from tests.lines import raw_lines
from tillroll.operators.cleaning import STAGES, CleaningRun, Fence, fill_descriptions, keyed_lines


def _wide_fences(run_raw):
    # Fences that admit everything, to test the other rules in isolation.
    return dict(quantity_fence=Fence("Quantity", 0.0, 1e9, 0.0), price_fence=Fence("UnitPrice", 0.0, 1e9, 0.0))


def test_description_donors_follow_file_order(spark):
    raw = raw_lines(
        spark,
        [
            {"StockCode": "A", "Description": None},
            {"StockCode": "A", "Description": "x"},
            {"StockCode": "A", "Description": "y"},
            {"StockCode": "B", "Description": None},
            {"StockCode": "C", "Description": "only donor", "CustomerID": None},
            {"StockCode": "C", "Description": None},
            {"StockCode": None, "Description": None},
            {"StockCode": "a", "Description": None},
        ],
    )
    got = {r.row_id: r.Description for r in fill_descriptions(keyed_lines(raw)).collect()}
    assert got == {0: "x", 1: "x", 2: "y", 3: "Unknown Product", 5: "Unknown Product", 6: "Unknown Product", 7: "Unknown Product"}


def test_positive_values(spark):
    raw = raw_lines(spark, [{"Quantity": q} for q in (-1, 0, None, 1)] + [{"UnitPrice": float("nan")}])
    run = CleaningRun(raw, AS_OF, **_wide_fences(raw))
    assert [r.row_id for r in run.clean().collect()] == [3]


def test_quartile_fence(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 13, 14]
    raw = raw_lines(spark, [{"Quantity": q, "StockCode": f"S{i}"} for i, q in enumerate(values)])
    run = CleaningRun(raw, AS_OF)
    q = run.quantity_fence
    assert (q.q1, q.q3, q.lower, q.upper) == (3.0, 7.0, -3.0, 13.0)
    assert sorted(r.Quantity for r in run.clean().collect()) == [1, 2, 3, 4, 5, 6, 7, 13]


def test_date_rules(spark):
    dates = ["junk", "2009-12-31 23:59:00", "2010-01-01 00:00:00", "2020-01-01 00:00:00", "2020-01-01 00:00:01"]
    raw = raw_lines(spark, [{"InvoiceDate": d, "StockCode": f"S{i}"} for i, d in enumerate(dates)])
    run = CleaningRun(raw, AS_OF, **_wide_fences(raw))
    assert sorted(r.row_id for r in run.clean().collect()) == [2, 3]
    reasons = {r.row_id: r.reason for r in run.rejected().collect()}
    assert reasons == {0: "valid_dates", 1: "date_window", 4: "date_window"}


def test_dedup_rules(spark):
    raw = raw_lines(
        spark,
        [
            {"InvoiceNo": "1", "Quantity": 2},
            {"InvoiceNo": "2", "Quantity": 5},
            {"InvoiceNo": "1", "Quantity": 2, "Description": "red mug  "},
            {"StockCode": None, "InvoiceNo": "3"},
            {"StockCode": None, "InvoiceNo": "4"},
        ],
    )
    run = CleaningRun(raw, AS_OF, **_wide_fences(raw))
    clean = {r.row_id: r for r in run.clean().collect()}
    assert sorted(clean) == [0, 3]
    assert clean[0].Quantity == 2 and clean[0].Description == "Red Mug"
    losses = {r.row_id: (r.reason, r.kept_row_id) for r in run.dedup_losses().collect()}
    assert losses == {2: ("identical_rows", 0), 1: ("key_dedup", 0), 4: ("key_dedup", 3)}


def test_repeats_are_traced_in_two_shuffles(spark):
    repeated = [{"InvoiceNo": str(i % 3), "Description": ("Mug", "mug ")[i % 2]} for i in range(12)]
    raw = raw_lines(spark, repeated + [{"StockCode": f"S{i % 4}", "Quantity": 1 + i % 2} for i in range(12)])
    run = CleaningRun(raw, AS_OF, **_wide_fences(raw))
    lines = run.candidates(carry=("file_name", "sheet_row")).checkpoint()
    found = run.dedup_losses(lines)
    # All lines move once, by sale key; those of repeated keys once more, after their descriptions are normalised.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    # Sale keys that are too frequent for one task take another way to the same rows.
    crowded = run.dedup_losses(lines, crowded=5)
    assert sorted(found.collect()) == sorted(crowded.collect())
    assert found.where("reason = 'key_dedup'").count() == 2 and found.count() == 19


def test_lines_are_sorted_only_after_their_shuffle(spark):
    rows = [{"CustomerID": float(i % 3), "StockCode": ("A", None)[i % 2], "Quantity": 1 + i,
             "InvoiceDate": ("2011-05-01 10:00:00", "5/1/2011 10:00", "no date")[i % 5 % 3]} for i in range(60)]
    raw = raw_lines(spark, rows)
    clean = CleaningRun(raw, AS_OF, **_wide_fences(raw)).clean()
    # A task that reads a large file would otherwise sort all of its lines.
    before_shuffle = clean._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(CustomerID")[1]
    assert "min(struct(row_id" not in before_shuffle
    # Very frequent keys are reduced first, also if their date is written in several ways.
    crowded = CleaningRun(raw, AS_OF, **_wide_fences(raw), crowded=5)
    assert crowded.crowded_groups and sorted(crowded.clean().collect()) == sorted(clean.collect())
    assert clean.count() == 6


def test_clean_columns_and_laws(spark):
    raw = raw_lines(
        spark,
        [
            {"Quantity": 3, "UnitPrice": 20.0, "InvoiceDate": "1/2/2011 9:05"},
            {"Quantity": 10, "UnitPrice": 60.0, "StockCode": "X", "CustomerID": 20002.9},
            {"CustomerID": None},
            {"InvoiceDate": "   "},
        ],
    )
    run = CleaningRun(raw, AS_OF, **_wide_fences(raw))
    rows = {r.row_id: r for r in run.clean().collect()}
    r0 = rows[0]
    assert r0.InvoiceDate == dt.datetime(2011, 1, 2, 9, 5)
    assert (r0.TotalPrice, r0.OrderSize, r0.DayOfWeek, r0.WeekOfYear, r0.InvoiceYear) == (60.0, "Medium", 6, 52, 2011)
    assert rows[1].CustomerID == 20002 and rows[1].OrderSize == "Large"
    rejected = run.rejected().collect()
    assert {r.row_id: r.reason for r in rejected} == {2: "missing_keys", 3: "missing_keys"}
    assert {r.row_id for r in rejected}.isdisjoint(rows) and len(rejected) + len(rows) == raw.count()
    funnel = [(r.stage, r.rows) for r in run.funnel().collect()]
    assert [s for s, _ in funnel] == list(STAGES)
    counts = [n for _, n in funnel]
    assert counts == sorted(counts, reverse=True) and counts[-1] == len(rows)


def test_partitioning_does_not_change_results(spark):
    from tests.conftest import data_dir
    from tillroll.sources.tables import read_invoice_lines

    raw = read_invoice_lines(spark, data_dir("sf0.001"))
    one = CleaningRun(raw, AS_OF).clean()
    many = CleaningRun(raw.repartition(7, F.col("Country")), AS_OF).clean()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
