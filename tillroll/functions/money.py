"""Money arithmetic: line totals rounded like the loader, size classes and text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"

# Order size classes on the unrounded line total: (0, 50] Small, (50, 500] Medium, above Large.
ORDER_SIZE_EDGES = (0.0, 50.0, 500.0)
ORDER_SIZE_LABELS = ("Small", "Medium", "Large")


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """quantity × price × 100 rounded half to even on the double, as a whole number of cents.

    A product of 1.015 gives 101, because binary 1.015 lies just below the half.  Whole numbers add
    up much faster than decimals.
    """
    return F.rint(quantity * unit_price * F.lit(100.0)).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast(CENTS)


def rounded_line_total(quantity: Column, unit_price: Column) -> Column:
    """:func:`line_cents` as an exact amount."""
    return from_cents(line_cents(quantity, unit_price))


def order_size(total: Column) -> Column:
    low, mid, high = ORDER_SIZE_EDGES
    small, medium, large = ORDER_SIZE_LABELS
    return (
        F.when((total > low) & (total <= mid), small)
        .when((total > mid) & (total <= high), medium)
        .when(total > high, large)
    )


def two_decimals(amount: Column) -> Column:
    """Amount rounded to cents half to even, written with exactly two decimals, no grouping."""
    return F.bround(amount.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def currency_text(amount: Column) -> Column:
    """Dashboard money text: dollar sign, thousands separators, two decimals (``$1,234.50``)."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount.cast("decimal(38,10)"), 2).cast("double"), 2))


def count_text(n: Column) -> Column:
    """Dashboard count text with thousands separators (``1,234``)."""
    return F.format_number(n.cast("long"), 0)
