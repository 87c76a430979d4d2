"""Strict parsing of dates kept as text.

A value is a date only if its whole text has the expected shape (one- or
two-digit month and day, four-digit year) and names a real calendar day.
Anything else, including two-digit years, other separators and surrounding
spaces, parses to NULL.  The shape check is a regular expression so that
Spark's lenient field widths (``M`` also reads ``003``) cannot widen it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateFormat:
    """A text date layout: the full-match shape and the Spark parse pattern."""

    shape: str
    pattern: str


#: month/day/year as in ``3/6/2022`` or ``03/06/2022``.
US_DATE = DateFormat(shape=r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", pattern="M/d/yyyy")
#: year-month-day as in ``2023-4-7`` or ``2023-04-07``.
ISO_DATE = DateFormat(shape=r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", pattern="yyyy-M-d")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: DateFormat) -> Column:
    """Parse text to ``DateType``; text of the wrong shape or an impossible day is NULL."""
    text = _col(c)
    return F.when(text.rlike(fmt.shape), F.try_to_date(text, fmt.pattern))


def is_unparsable(c: str | Column, fmt: DateFormat) -> Column:
    """TRUE where the text is present but is not a valid date of ``fmt``."""
    text = _col(c)
    return text.isNotNull() & parse_date(text, fmt).isNull()


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` key of a date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
