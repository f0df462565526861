"""Column expressions shared by the operators."""

from fundscope.functions.parsing import (
    decimal_text,
    iso_date,
    month_start,
    nan_to_null,
)
from fundscope.functions.formatting import (
    annualise,
    format_amount,
    lakh_crore,
    month_year_label,
    normalize_label,
    pct_to_share,
    string_match,
)
from fundscope.functions.labels import benchmark_family, month_label, short_label

__all__ = [
    "annualise",
    "format_amount",
    "lakh_crore",
    "month_year_label",
    "normalize_label",
    "pct_to_share",
    "string_match",
    "benchmark_family",
    "decimal_text",
    "iso_date",
    "month_label",
    "month_start",
    "nan_to_null",
    "short_label",
]
