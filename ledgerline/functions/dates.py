"""Date parsing and date literals.

Feed timestamps are UTC wall-clock values without zone (``timestamp_ntz``),
so literals are built as ``TIMESTAMP_NTZ`` too: comparisons then stay on the
column's own type and are pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written exactly as four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def strict_date(column: Column | str, pattern: str = ISO_DATE_PATTERN,
                fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text to a date only when it is written exactly in ``fmt``.

    Spaces, times, other layouts and impossible days give NULL instead of
    raising under ANSI mode.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(pattern), F.try_to_date(col, fmt))


def date_literal(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def timestamp_literal(value: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def next_midnight(value: dt.date | str) -> Column:
    """Start of the day after ``value``: rows landed on or before it are ``< next_midnight``."""
    day = as_date(value) + dt.timedelta(days=1)
    return timestamp_literal(dt.datetime(day.year, day.month, day.day))


def date_key(column: Column | str) -> Column:
    """Date to a yyyymmdd integer."""
    col = F.col(column) if isinstance(column, str) else column
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def month_start(column: Column | str) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(col, "month")


def landed_on_or_before(df, load_date, column: str = "landed_at"):
    """Rows whose landing time falls on ``load_date`` or earlier."""
    return df.filter(F.col(column) < next_midnight(load_date))


def landed_on(df, load_date, column: str = "landed_at"):
    day = as_date(load_date)
    start = timestamp_literal(dt.datetime(day.year, day.month, day.day))
    return df.filter((F.col(column) >= start) & (F.col(column) < next_midnight(day)))
