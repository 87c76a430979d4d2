"""Column expressions shared by the operators: text folding, dates, exact ratios."""

from tablewash.functions.dates import ISO_DATE, US_DATE, DateFormat, month_key, parse_date
from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import (
    FOLDED,
    fold,
    starts_with,
    strip_trailing,
    trim_spaces,
)

__all__ = [
    "FOLDED",
    "ISO_DATE",
    "US_DATE",
    "DateFormat",
    "fold",
    "month_key",
    "parse_date",
    "rounded_ratio",
    "starts_with",
    "strip_trailing",
    "trim_spaces",
]
