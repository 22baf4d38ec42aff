"""Daily price bars: current versions, quarantine and the seeded price history.

Every ingest run lands the full history of the symbols it fetched, so one
session repeats once per run, and later fetches restate older adjusted prices.
The current version of a session is the one fetched last. It is computed with a
grouped ``max_by`` so that Spark combines repeats map-side before the shuffle:
a symbol refreshed by every run (a hot key) sends at most one row per session
per input partition across the network, whatever the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import nan_to_null
from panelforge.policy import HISTORY_START, KNOWN_ZONES
from panelforge.schemas import BAR_COLUMNS

PRICE_COLUMNS = ("open", "high", "low", "close")


def _clean_prices(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})


def fetch_version(fetched_at: str = "fetched_at", run_id: str = "run_id") -> Column:
    """Ordering of landed versions: later fetch first, larger run id on a tie."""
    return F.struct(F.col(fetched_at), F.col(run_id))


def bars_latest_version(price_bars: DataFrame) -> DataFrame:
    """One row per (ticker, bar_ts): the row with the latest fetch, NaN prices as NULL.

    Ties on (fetched_at, run_id) are exact repeats, so any of them may win.
    Landing a file twice changes nothing, since a repeat never outranks itself.
    Each column is its own ``max_by`` over the same version order, so every
    column comes from the winning row, and Catalyst drops the aggregates (and
    the Parquet columns) that a downstream query does not read.
    """
    version = fetch_version()
    payload = [c for c in BAR_COLUMNS if c not in ("ticker", "bar_ts")]
    latest = price_bars.groupBy("ticker", "bar_ts").agg(
        *[F.max_by(c, version).alias(c) for c in payload]
    )
    return _clean_prices(latest.select(*BAR_COLUMNS))


def quarantine_reason(
    close: str = "close", volume: str = "volume", tz: str = "tz", bar_ts: str = "bar_ts"
) -> Column:
    """First failing check of a landed bar, or NULL when the bar is clean."""
    c = F.col(close)
    midnight = F.to_date(F.col(bar_ts)).cast("timestamp_ntz")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("missing_close"))
        .when(F.col(volume).isNull(), F.lit("missing_volume"))
        .when(~F.col(tz).isin(*KNOWN_ZONES), F.lit("bad_zone"))
        .when(F.col(bar_ts) != midnight, F.lit("not_midnight"))
    )


def bars_quarantine(price_bars: DataFrame) -> DataFrame:
    """Every landed bar (repeats included) that fails a check, with the first reason.

    Rows are copied as landed, except that a NaN close is reported as NULL.

    The quarantine only reports; the panel keeps these rows because it never
    fills or drops prices.
    """
    flagged = price_bars.withColumn("reason", quarantine_reason())
    reported = flagged.where(F.col("reason").isNotNull()).withColumn("close", nan_to_null("close"))
    return reported.select(*BAR_COLUMNS, "reason")


def seeded_bars(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Current bars of symbols that exactly equal a watchlist value.

    A left-semi join: a symbol listed twice still gives one row per session,
    and a padded or differently cased seed value matches nothing.
    """
    return latest.join(watchlist.select("ticker"), on="ticker", how="left_semi")


def price_history_scan(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Current close (as ``adj_close``) and volume of every seeded symbol, no date filter."""
    return seeded_bars(latest, watchlist).select(
        "ticker", "bar_ts", "tz", nan_to_null("close").alias("adj_close"), "volume"
    )


def _as_ntz(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
    else:
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_range_filter(
    bars: DataFrame,
    start: dt.date | str = HISTORY_START,
    end: dt.date | str | None = None,
    bar_ts: str = "bar_ts",
) -> DataFrame:
    """Keep bars with ``start <= bar_ts < end`` on the exchange-local wall clock.

    ``end`` is exclusive and defaults to today's date, the run's date. The
    bounds are literals, so the predicate is pushed into the Parquet scan.
    """
    end = dt.date.today() if end is None else end
    ts = F.col(bar_ts)
    return bars.where((ts >= _as_ntz(start)) & (ts < _as_ntz(end)))
