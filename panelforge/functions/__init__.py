"""Column expressions shared by the sources and operators."""

from panelforge.functions.columns import (
    date_parse,
    is_uk_suffix,
    market_of,
    local_session_date,
    nan_to_null,
    numeric_coerce,
    regex_contains,
    segment_of,
    suffix_match,
    utc_session_date,
)

__all__ = [
    "date_parse",
    "is_uk_suffix",
    "market_of",
    "local_session_date",
    "nan_to_null",
    "numeric_coerce",
    "regex_contains",
    "segment_of",
    "suffix_match",
    "utc_session_date",
]
