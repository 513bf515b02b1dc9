"""Calendar keys and period bounds for zoneless timestamps.

Period filters are written as half-open ranges on the raw timestamp column,
so Spark can push them into the Parquet scan; month and quarter tests that
cannot be expressed as one range fall back to ``month()`` / ``quarter()``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_KEY_FORMAT = "yyyy-MM"

QUARTERS = {"Q1": 1, "Q2": 2, "Q3": 3, "Q4": 4}


def month_key(col: Column | str) -> Column:
    """'YYYY-MM' of a timestamp or date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, MONTH_KEY_FORMAT)


def month_start(col: Column | str) -> Column:
    """First day of the month: a key that is cheaper to group many rows by than its text."""
    return F.trunc(F.to_date(col), "MM")


def minute_text(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM' on a 24-hour clock; seconds are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    # The text of a zoneless time has no session time zone in it, so nothing shifts.
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def parse_month(key: str) -> dt.datetime:
    """First instant of a 'YYYY-MM' month."""
    year, month = key.split("-")
    return dt.datetime(int(year), int(month), 1)


def add_months(start: dt.datetime, months: int) -> dt.datetime:
    index = start.year * 12 + (start.month - 1) + months
    return dt.datetime(index // 12, index % 12 + 1, 1)


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a month and first instant of the next one."""
    start = dt.datetime(int(year), int(month), 1)
    return start, add_months(start, 1)


def last_day_midnight(year: int, month: int) -> dt.datetime:
    """00:00 of the last day of a month."""
    _, nxt = month_bounds(year, month)
    return nxt - dt.timedelta(days=1)


def quarter_number(quarter: str | int | None) -> int | None:
    """'Q1'..'Q4' (or 1..4) as a number; any other value is an error."""
    if quarter is None:
        return None
    if isinstance(quarter, int) and 1 <= quarter <= 4:
        return quarter
    if isinstance(quarter, str) and quarter in QUARTERS:
        return QUARTERS[quarter]
    raise ValueError(f"quarter must be one of Q1, Q2, Q3, Q4, not {quarter!r}")


def ts(value: dt.datetime | dt.date | str) -> Column:
    """A zoneless timestamp literal (folded to a constant, so it reaches the scan)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def in_month(col: Column | str, year: int, month: int, month_end: str = "full_day") -> Column:
    """Timestamp within a calendar month.

    ``month_end='full_day'`` counts the whole month.  ``'midnight'`` ends the
    month at 00:00 of its last day inclusive, as a date-only upper bound
    applied to a timestamp does.
    """
    c = F.col(col) if isinstance(col, str) else col
    start, nxt = month_bounds(year, month)
    if month_end == "full_day":
        return (c >= ts(start)) & (c < ts(nxt))
    if month_end == "midnight":
        return (c >= ts(start)) & (c <= ts(last_day_midnight(year, month)))
    raise ValueError(f"month_end must be 'full_day' or 'midnight', not {month_end!r}")


def in_month_range(col: Column | str, start: str | None, end: str | None) -> Column:
    """Timestamp whose 'YYYY-MM' lies in [start, end]; either bound may be None."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts(parse_month(start)))
    if end is not None:
        cond = cond & (c < ts(add_months(parse_month(end), 1)))
    return cond


def in_period(
    col: Column | str,
    year: int | None = None,
    quarter: str | int | None = None,
    month: int | None = None,
    month_end: str = "full_day",
) -> Column:
    """Optional calendar filters on year, quarter ('Q1'..'Q4') and month."""
    c = F.col(col) if isinstance(col, str) else col
    q = quarter_number(quarter)
    if month_end not in ("full_day", "midnight"):
        raise ValueError(f"month_end must be 'full_day' or 'midnight', not {month_end!r}")
    cond = F.lit(True)
    if year is not None and month is not None:
        cond = in_month(c, year, month, month_end)
    elif year is not None:
        cond = (c >= ts(dt.datetime(int(year), 1, 1))) & (c < ts(dt.datetime(int(year) + 1, 1, 1)))
    elif month is not None:
        cond = F.month(c) == F.lit(int(month))
    if q is not None:
        if year is not None and month is None:
            start = dt.datetime(int(year), 3 * (q - 1) + 1, 1)
            cond = (c >= ts(start)) & (c < ts(add_months(start, 3)))
        else:
            cond = cond & (F.quarter(c) == F.lit(q))
    return cond & c.isNotNull()


def with_calendar(df, col: str = "moved_at"):
    """Add day, year, month, month_key and minute_text of ``col``."""
    c = F.col(col)
    return df.withColumns(
        {
            "day": F.to_date(c),
            "year": F.year(c),
            "month": F.month(c),
            "month_key": month_key(c),
            "minute_text": minute_text(c),
        }
    )


def storage_days(import_date: Column | str, export_date: Column | str, as_of) -> Column:
    """Calendar days from the last receipt to the last issue, or to ``as_of``."""
    i = F.col(import_date) if isinstance(import_date, str) else import_date
    e = F.col(export_date) if isinstance(export_date, str) else export_date
    end = F.coalesce(F.to_date(e), F.to_date(ts(as_of)))
    return F.datediff(end, F.to_date(i)).cast("int")
