"""Display labels and derived text attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c: Column | str) -> Column:
    """Label a month date like ``Apr-24`` (English month, two-digit year)."""
    return F.date_format(_col(c), "MMM-yy")


def short_label(c: Column | str, length: int = 15) -> Column:
    """The first ``length`` characters of a text, for chart labels."""
    return F.substring(_col(c), 1, length)


def benchmark_family(c: Column | str) -> Column:
    """Family of a benchmark name: first run of non-space characters, ``100`` removed, upper-cased.

    ``NIFTY100 TRI`` gives ``NIFTY`` and ``Gilt Index`` gives ``GILT``; NULL when
    the name is NULL or blank.
    """
    first_word = F.regexp_extract(_col(c), r"\S+", 0)
    return F.when(first_word != "", F.upper(F.regexp_replace(first_word, "100", "")))
