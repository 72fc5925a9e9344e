"""Date and month expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spelling of an order date: yyyy-MM-dd, optionally followed by a
# space or "T" and HH:mm:ss with an optional fraction. Checked after trimming.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def parse_timestamp(col: str | Column) -> Column:
    """Parse one date text into ``timestamp_ntz``; unreadable text gives null.

    Each value is judged on its own: the trimmed text must match
    ``TIMESTAMP_PATTERN`` and name a real calendar instant (``try_cast``
    rejects February 30, month 13 and so on instead of raising under ANSI).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_after(year_month: str | Column, months: int | Column = 1) -> Column:
    """The ``yyyy-MM`` label ``months`` calendar months after ``year_month``."""
    ym = F.col(year_month) if isinstance(year_month, str) else year_month
    first_day = F.to_date(F.concat(ym, F.lit("-01")))
    return F.date_format(F.add_months(first_day, months), "yyyy-MM")
