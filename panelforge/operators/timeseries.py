"""Macro alignment, joins and gap fills.

Macro series are small by construction: at most one observation per calendar
day per series, so an aligned macro table has at most one row per date. That
bound is what makes it safe to broadcast to every panel partition.

Fills run per ticker over the panel, which holds one row per ticker and
trading day; a ticker's partition therefore never exceeds the number of
sessions since the history start, however many runs refetched it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import local_session_date, utc_session_date
from panelforge.operators.sizing import checked_broadcast
from panelforge.policy import DEFAULT_LAGS, MACRO_SERIES_COLUMNS
from panelforge.schemas import MACRO_COLUMNS, PANEL_COLUMNS


def publication_lag(macro_long: DataFrame, lags: Mapping[str, int] = DEFAULT_LAGS) -> DataFrame:
    """Shift each listed series by ``n`` observations in date order.

    Each date then carries the value published ``n`` observations earlier; the
    first ``n`` dates become NULL and the last ``n`` values are dropped. A NULL
    value still counts as an observation. Other series pass unchanged.
    """
    w = Window.partitionBy("series_id").orderBy("obs_date")
    value = F.col("value")
    for series, n in lags.items():
        value = F.when(F.col("series_id") == F.lit(series), F.lag("value", n).over(w)).otherwise(value)
    return macro_long.select("series_id", "obs_date", value.alias("value"))


def macro_align(
    macro_long: DataFrame, columns: Mapping[str, str] = MACRO_SERIES_COLUMNS
) -> DataFrame:
    """One row per date present in any listed series, one column per series.

    A series without a row on a date gives NULL there. Other series are ignored.
    """
    series = list(columns)
    wide = (
        macro_long.where(F.col("series_id").isin(series))
        .groupBy("obs_date")
        .pivot("series_id", series)
        .agg(F.max("value"))
    )
    return wide.select("obs_date", *[F.col(s).cast("double").alias(c) for s, c in columns.items()])


def with_trade_date(bars: DataFrame, mode: str = "utc") -> DataFrame:
    """Add ``trade_date``: the UTC calendar date (``'utc'``) or the exchange date (``'local'``)."""
    if mode == "utc":
        return bars.withColumn("trade_date", utc_session_date("bar_ts", "tz"))
    if mode == "local":
        return bars.withColumn("trade_date", local_session_date("bar_ts"))
    raise ValueError(f"unknown session date mode {mode!r}")


def macro_left_join(panel: DataFrame, macro_wide: DataFrame) -> DataFrame:
    """Attach macro values by exact date; no match gives NULLs. Row count is kept.

    A monthly value dated on a day the ticker has no row is never seen by it;
    this is an exact join followed by fills, not an as-of join.
    """
    macro = macro_wide.withColumnRenamed("obs_date", "trade_date")
    joined = panel.join(checked_broadcast(macro), on="trade_date", how="left")
    return joined.select(*PANEL_COLUMNS)


def macro_calendar(macro_wide: DataFrame, columns: Sequence[str] = MACRO_COLUMNS) -> DataFrame:
    """Per calendar day between the first and last observation, the latest non-NULL value of each column.

    The calendar has one row per day (a few thousand for decades of data), so
    it stays small whatever the size of the panel and is filled in one ordered
    pass in a single task.
    """
    bounds = macro_wide.agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("obs_date"))
    filled = days.join(macro_wide, "obs_date", "left")
    upto = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "obs_date",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns],
    )


def macro_asof_attach(panel: DataFrame, macro_wide: DataFrame) -> DataFrame:
    """Point-in-time attach: each row takes, per column, the latest non-NULL value dated on or before it.

    Implemented as an equi-join to a forward-filled daily calendar: a date past
    the last observation looks up the last calendar day (a scalar subquery),
    and a date before the first one finds nothing. No value dated after
    ``trade_date`` is used, and nothing is filled backwards.
    """
    cal = macro_calendar(macro_wide)
    last_day = macro_wide.agg(F.max("obs_date")).scalar()
    keyed = panel.drop(*MACRO_COLUMNS).withColumn("lookup", F.least(F.col("trade_date"), last_day))
    joined = keyed.join(
        checked_broadcast(cal.select(F.col("obs_date").alias("lookup"), *MACRO_COLUMNS)),
        on="lookup",
        how="left",
    )
    return joined.select(*PANEL_COLUMNS)


def _ticker_window():
    return Window.partitionBy("ticker").orderBy("trade_date")


def forward_fill(panel: DataFrame, columns: Iterable[str] = MACRO_COLUMNS) -> DataFrame:
    """Carry each column's last non-NULL value forward within a ticker, without limit."""
    upto = _ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns})


def continue_fill(panel: DataFrame, carried: DataFrame, columns: Sequence[str] = MACRO_COLUMNS) -> DataFrame:
    """Forward fill of rows that all follow a ticker's earlier ones, whose last known values are in ``carried``.

    Equals the forward fill of all its rows. Tickers that aren't in ``carried`` are left out.
    """
    start = carried.select("ticker", *(F.col(c).alias(f"carried_{c}") for c in columns))
    filled = forward_fill(panel, columns).join(start, "ticker")
    return filled.withColumns({c: F.coalesce(c, f"carried_{c}") for c in columns}).select(*panel.columns)


def backward_fill(panel: DataFrame, columns: Iterable[str] = MACRO_COLUMNS) -> DataFrame:
    """Fill what the forward fill left (a ticker's leading gap) from its first non-NULL value.

    Uses a whole-partition frame, which Spark evaluates once per partition,
    rather than a per-row frame to the end of the partition.
    """
    whole = _ticker_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return panel.withColumns(
        {c: F.coalesce(F.col(c), F.first(c, ignorenulls=True).over(whole)) for c in columns}
    )


def drop_missing_macro(panel: DataFrame, required: Iterable[str] = ("us_inflation_exp",)) -> DataFrame:
    """Drop rows in which any required column is still NULL after the fills."""
    return panel.dropna(subset=list(required))
