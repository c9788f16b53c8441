"""Zone-less date handling: strict parsing of the workbook's date text and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three date-time layouts the workbooks use, matched on the whole cell text:
# yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss and M/d/yyyy H:mm (month first).
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
US_DATE_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# Earliest sale date the cleaning job accepts.
WINDOW_START = "2010-01-01 00:00:00"


def ntz_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so that no time zone is involved."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def parse_invoice_ts(c: Column) -> Column:
    """Date text → TIMESTAMP_NTZ; other layouts and impossible dates give NULL.

    The month-first layout is rewritten into ISO order; the cast validates the calendar
    (month 13, day 0, hour 25, 30 February all fail) without any zone or DST shift.
    """
    us_as_iso = F.regexp_replace(c, US_DATE_TIME, "$3-$1-$2 $4:$5:00")
    return (
        F.when(c.rlike(ISO_DATE_TIME), c.try_cast("timestamp_ntz"))
        .when(c.rlike(US_DATE_TIME), us_as_iso.try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def in_window(ts: Column, as_of: dt.datetime) -> Column:
    """True when ts lies in [2010-01-01, as_of], both ends inclusive; false for NULL."""
    return F.coalesce(ts.between(ntz_literal(WINDOW_START), ntz_literal(as_of)), F.lit(False))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Calendar year, month, day, weekday (Monday 0) and ISO week of a timestamp."""
    return {
        "InvoiceYear": F.year(ts),
        "InvoiceMonth": F.month(ts),
        "InvoiceDay": F.dayofmonth(ts),
        "DayOfWeek": F.weekday(ts),
        "WeekOfYear": F.weekofyear(ts),
    }


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date or zone-less timestamp, as a DATE."""
    return F.trunc(F.to_date(d), "month")


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def ntz_to_instant(ts: Column) -> Column:
    """A zone-less timestamp read as UTC, as an instant (TIMESTAMP): no session zone or DST applies."""
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.timestamp_micros(minutes * 60_000_000 + micros)


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz_literal("1970-01-01 00:00:00"))
