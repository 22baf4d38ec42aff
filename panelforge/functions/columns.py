"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.policy import ETF_SECTOR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so that NULL-aware functions skip it."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


#: A decimal number, with or without an exponent. Spark's cast also takes texts such as '5d' and 'Infinity'.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numeric_coerce(c: str | Column) -> Column:
    """Parse text as a finite double; blank, '.', 'NaN' and any other text that is no number become NULL."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def suffix_match(c: str | Column, suffix: str) -> Column:
    """True when the text ends with ``suffix``, ignoring ASCII case (SQL ``ILIKE '%suffix'``)."""
    return F.lower(_col(c)).endswith(suffix.lower())


def is_uk_suffix(ticker: str | Column = "ticker") -> Column:
    """True when the symbol ends with '.L' in any ASCII case (London listing)."""
    return suffix_match(ticker, ".L")


def date_parse(text: str | Column, fmt: str = "yyyy-MM-dd", what: str | Column = "value") -> Column:
    """Parse a date strictly: unparseable or missing text fails the query, naming ``what``.

    The failure does not depend on the session's ANSI setting.
    """
    t = _col(text)
    parsed = F.try_to_date(t, fmt)
    label = F.lit(what) if isinstance(what, str) else what
    message = F.concat(F.lit("unparseable date in "), label, F.lit(": "), F.coalesce(t, F.lit("<missing>")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed).cast("date")


def regex_contains(c: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression test; NULL input counts as no match."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def utc_session_date(bar_ts: str | Column = "bar_ts", tz: str | Column = "tz") -> Column:
    """UTC calendar date of the instant at which the wall clock in ``tz`` shows ``bar_ts``.

    A London session stamped at local midnight in summer time moves back one day.
    """
    return F.to_date(F.convert_timezone(_col(tz), F.lit("UTC"), _col(bar_ts)))


def local_session_date(bar_ts: str | Column = "bar_ts") -> Column:
    """Exchange-local calendar date of a bar: its wall-clock date, no zone applied."""
    return F.to_date(_col(bar_ts))


def segment_of(ticker: str | Column = "ticker", sector: str | Column = "sector") -> Column:
    """Segment label, first match winning: ETF by sector, UK by suffix, otherwise US."""
    return (
        F.when(_col(sector) == F.lit(ETF_SECTOR), F.lit("ETF"))
        .when(is_uk_suffix(ticker), F.lit("UK"))
        .otherwise(F.lit("US"))
    )


def market_of(ticker: str | Column = "ticker") -> Column:
    """Listing market of a symbol: 'UK' for a '.L' suffix in any case, else 'US'."""
    return F.when(is_uk_suffix(ticker), F.lit("UK")).otherwise(F.lit("US"))
