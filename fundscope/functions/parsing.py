"""Parsing of values delivered as text.

Raw files carry numbers and dates as text with junk mixed in (``n/a``,
``abc``, ``1,234.00``, ``2024-02-30``, ``05/03/2024``). These expressions turn
such text into typed values and give NULL, never an error, for anything that
is not well formed, so a single bad cell cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional decimal point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A date written yyyy-MM-dd with exactly two-digit month and day, and nothing after it, not even a line end.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A month written yyyy-MM.
ISO_MONTH = r"^[0-9]{4}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """Read text as a double after trimming spaces; NULL unless a plain decimal.

    ``NaN``, ``abc``, ``-``, ``n/a``, thousands separators and empty text all
    give NULL.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))


def iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a DATE; NULL for any other form or an impossible day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def month_start(c: Column | str) -> Column:
    """Parse ``yyyy-MM`` text to the first day of that month as a DATE."""
    c = _col(c)
    return F.when(c.rlike(ISO_MONTH), F.try_to_date(c, "yyyy-MM"))


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
