"""Display formatting and unit scaling for dashboard figures."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE_PER_LAKH_CRORE = 100000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(c: Column | str, digits: int = 0, prefix: str = "", suffix: str = "") -> Column:
    """Text like ``₹31,002 Cr``: thousands separators, ``digits`` decimals, optional prefix and suffix."""
    return F.concat(F.lit(prefix), F.format_number(_col(c), digits), F.lit(suffix))


def month_year_label(c: Column | str) -> Column:
    """Label a date like ``Apr 2024``."""
    return F.date_format(_col(c), "MMM yyyy")


def string_match(c: Column | str, pattern: str, case_sensitive: bool = True) -> Column:
    """True where the regular expression ``pattern`` occurs anywhere in the text; NULL text never matches."""
    regex = pattern if case_sensitive else f"(?i){pattern}"
    return F.coalesce(_col(c).rlike(regex), F.lit(False))


def normalize_label(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for matching user choices such as a risk appetite."""
    return F.lower(F.trim(_col(c)))


def lakh_crore(c: Column | str) -> Column:
    """Crore to lakh crore."""
    return _col(c) / CRORE_PER_LAKH_CRORE


def pct_to_share(c: Column | str) -> Column:
    """Percent (0-100) to a fraction (0-1)."""
    return _col(c) / 100.0


def annualise(c: Column | str, periods: int = 252) -> Column:
    """Scale a per-period ratio by the square root of the periods in a year."""
    return _col(c) * F.lit(math.sqrt(periods))
