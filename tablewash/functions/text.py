"""Text helpers.

Labels in the raw feeds are compared the way a case- and accent-insensitive
database collation compares them: ``'Acme'``, ``'ACME'`` and ``'Acmé'`` are one
value, while ``'Acme '`` (trailing space) is another.  Spark's ICU-based
``UNICODE_CI_AI`` collation (root locale, primary strength, spaces significant)
gives exactly that, so every comparison that should ignore case and accents
goes through :func:`fold`.  Binary comparison stays the default and the fast
path: a collated key costs an ICU comparison per row and plans sort-based
aggregation, so operators fold only the keys that need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Case- and accent-insensitive collation used for label comparisons.
FOLDED = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column, collation: str | None = FOLDED) -> Column:
    """Return ``c`` under ``collation``; ``None`` keeps binary comparison."""
    return F.collate(_col(c), collation) if collation else _col(c)


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 spaces from both ends; tabs and other blanks stay."""
    return F.trim(_col(c))


def strip_trailing(c: str | Column, chars: str) -> Column:
    """Strip every trailing character found in ``chars`` (a character set)."""
    return F.rtrim(_col(c), F.lit(chars))


def starts_with(c: str | Column, prefix: str, collation: str | None = FOLDED) -> Column:
    """Prefix test under ``collation``; NULL input gives NULL."""
    return F.startswith(fold(c, collation), F.lit(prefix))
