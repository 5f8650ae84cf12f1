"""Date expressions for ``year-month-day`` text.

Source dates are text such as ``2021-03-07`` or, unpadded, ``2021-3-7``. A valid
date is four year digits, then month and day with or without one leading zero,
naming a real calendar day, with no surrounding white space.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordernest.functions.columns import as_column

# Shape of valid date text; the calendar check is left to the parser.
DATE_TEXT_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Spark datetime pattern accepting one- or two-digit month and day.
DATE_TEXT_PATTERN = "yyyy-M-d"


def is_valid_date_text(col: Column | str) -> Column:
    """True when the text is a valid date, False when not, NULL for NULL."""
    c = as_column(col)
    parsed = F.try_to_date(c, DATE_TEXT_PATTERN)
    return c.rlike(DATE_TEXT_REGEX) & parsed.isNotNull()


def parse_date(col: Column | str) -> Column:
    """Parse date text, giving NULL for NULL or invalid text."""
    c = as_column(col)
    return F.when(c.rlike(DATE_TEXT_REGEX), F.try_to_date(c, DATE_TEXT_PATTERN))


def parse_date_strict(col: Column | str, label: str | None = None) -> Column:
    """Parse date text and fail the job on text that is not a valid date.

    NULL stays NULL; callers that need a value check for NULL themselves.
    """
    c = as_column(col)
    name = label or (col if isinstance(col, str) else "date")
    parsed = parse_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable date in {name}: '"), c, F.lit("'")))
    )


def on_or_after_year_text(col: Column | str, cutoff: dt.date | str) -> Column:
    """A filter on the raw date text that keeps every valid date on or after
    ``cutoff`` (and possibly a few earlier ones of the same year).

    Valid text starts with the four year digits, so such dates sort at or
    after the cutoff's year as text. Unlike a condition on the parsed date,
    this comparison reaches Parquet and JDBC scans, where statistics skip
    whole row groups of older data; the exact date condition still follows.
    """
    year = (cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff)).year
    return as_column(col) >= F.lit(f"{year:04d}")


def delivery_delay(commit: Column | str, receipt: Column | str) -> Column:
    """Whole days from receipt to commit date; negative means delivered late."""
    return F.datediff(as_column(commit), as_column(receipt)).cast("long")


def is_late(commit: Column | str, receipt: Column | str) -> Column:
    """A line is late when its commit date is before its receipt date."""
    return as_column(commit) < as_column(receipt)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_column(col), "month")


def format_datetime(col: Column | str) -> Column:
    """Render a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` (NULL stays NULL).

    The text comes from a cast, which keeps the wall-clock value of a timestamp
    without a zone; date formatting would read it in the session's zone, where
    a clock change may skip it. The cast drops trailing zeros, put back here.
    """
    text = as_column(col).cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
