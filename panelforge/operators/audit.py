"""Audits of the landing, the seed list and the raw panel.

Distinct counts are computed in two aggregation levels (Spark rewrites
``count_distinct`` that way), so a symbol holding a large share of the rows is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.columns import (
    is_uk_suffix,
    local_session_date,
    nan_to_null,
    regex_contains,
    utc_session_date,
)
from panelforge.policy import UNKNOWN_SECTOR
from panelforge.schemas import BAR_COLUMNS

# The console's market count treats '.L' as a regular expression: any character
# followed by an upper-case L, anywhere in the symbol.
CONSOLE_UK_PATTERN = ".L"


def ingest_summary(panel: DataFrame) -> DataFrame:
    """One row: number of panel rows and exact number of distinct tickers."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ticker").alias("n_tickers")
    )


def market_split(panel: DataFrame, match: str = "suffix") -> DataFrame:
    """Distinct tickers counted as UK, and the rest by subtraction.

    ``match='suffix'`` tests a '.L' suffix in any case; ``match='regex'`` uses
    the console's unanchored pattern, which also counts symbols such as 'XYZL'
    and misses a lower-case '.l'.
    """
    if match == "suffix":
        uk = is_uk_suffix("ticker")
    elif match == "regex":
        uk = regex_contains(F.col("ticker"), CONSOLE_UK_PATTERN)
    else:
        raise ValueError(f"unknown market match {match!r}")
    per_ticker = panel.select("ticker").distinct().withColumn("uk", uk)
    counts = per_ticker.agg(
        F.count(F.when(F.col("uk"), 1)).alias("n_uk"), F.count(F.lit(1)).alias("n_all")
    )
    return counts.select("n_uk", (F.col("n_all") - F.col("n_uk")).alias("n_other"))


def unknown_sector_tickers(panel: DataFrame) -> DataFrame:
    """Distinct tickers having a row with sector exactly 'Unknown'; NULL sectors are not listed."""
    return panel.where(F.col("sector") == F.lit(UNKNOWN_SECTOR)).select("ticker").distinct()


def seed_not_ingested(watchlist: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct seed values with no panel row; exact, NULL-safe comparison (SQL EXCEPT)."""
    return watchlist.select("ticker").distinct().subtract(panel.select("ticker").distinct())


def ingested_not_seeded(price_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct landed tickers missing from the seed list (SQL EXCEPT)."""
    return price_bars.select("ticker").distinct().subtract(watchlist.select("ticker").distinct())


def audit_report(
    seed_missing: DataFrame, unseeded: DataFrame, unknown_sector: DataFrame
) -> DataFrame:
    """The three audit lists stacked as (check, ticker)."""
    tagged = [
        seed_missing.select(F.lit("seed_not_ingested").alias("check"), "ticker"),
        unseeded.select(F.lit("ingested_not_seeded").alias("check"), "ticker"),
        unknown_sector.select(F.lit("unknown_sector").alias("check"), "ticker"),
    ]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def watchlist_check(watchlist: DataFrame) -> DataFrame:
    """Seed values listed more than once or padded with a space or tab, with their count."""
    padded = F.col("ticker").rlike(r"^[ \t]|[ \t]$")
    counts = watchlist.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_listed"))
    flagged = counts.withColumn("padded", F.coalesce(padded, F.lit(False)))
    return flagged.where((F.col("n_listed") > 1) | F.col("padded")).select("ticker", "n_listed", "padded")


def duplicate_bar_report(price_bars: DataFrame) -> DataFrame:
    """Per landed ticker: rows, sessions, repeated sessions, exact repeats and runs.

    Exact repeats are rows minus distinct whole rows; grouping treats NULL as
    equal to NULL and NaN as equal to NaN. Rows are shuffled once by ticker and session, which
    serves all three inner groupings and spreads a ticker refetched by every run.
    """
    whole = price_bars.repartition("ticker", "bar_ts").groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_run = whole.groupBy("ticker", "bar_ts", "run_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    per_session = per_run.groupBy("ticker", "bar_ts").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows")
    )
    sessions = per_session.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_sessions"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("n_exact_repeats"),
    )
    runs = (
        price_bars.select("ticker", "run_id").distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("n_runs"))
    )
    return sessions.join(runs, "ticker", "inner").select(
        "ticker", "n_rows", "n_sessions", "n_repeated_sessions", "n_exact_repeats", "n_runs"
    )


def restated_bar_report(price_bars: DataFrame) -> DataFrame:
    """Per landed ticker: sessions whose close was restated by another fetch, and the largest spread.

    Providers restate adjusted closes when dividends or splits are applied
    later, so a session fetched twice can carry two closes. ``n_restated``
    counts sessions with at least two distinct non-missing closes;
    ``max_close_spread`` is the largest max-minus-min close of a session
    (0 when nothing was restated). Both levels aggregate map-side first.
    """
    close = nan_to_null("close")
    per_session = price_bars.groupBy("ticker", "bar_ts").agg(
        F.count_distinct(close).alias("n_closes"),
        (F.max(close) - F.min(close)).alias("spread"),
    )
    return per_session.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("n_closes") > 1, 1)).alias("n_restated"),
        F.coalesce(F.max("spread"), F.lit(0.0)).alias("max_close_spread"),
    )


def landing_counts_approx(price_bars: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per exchange zone: exact rows and HyperLogLog estimates of tickers and sessions.

    Sketches with ``2**log_buckets`` buckets keep every estimate well inside 5%
    of the exact count, small counts included, and stay a few kilobytes per zone.
    """

    def estimate(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, log_buckets)).cast("double")

    return price_bars.groupBy("tz").agg(
        F.count(F.lit(1)).alias("n_rows"),
        estimate(F.col("ticker")).alias("n_tickers_est"),
        estimate(F.xxhash64("ticker", "bar_ts")).alias("n_sessions_est"),
    )


def run_landing_report(ingest_runs: DataFrame, price_bars: DataFrame, asset_profiles: DataFrame) -> DataFrame:
    """Per ingest run: what it requested and the bars and profiles it actually landed."""
    bars = price_bars.groupBy("run_id").agg(
        F.count_distinct("ticker").alias("n_bar_tickers"), F.count(F.lit(1)).alias("n_bar_rows")
    )
    profiles = asset_profiles.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_profiles"))
    return (
        ingest_runs.select("run_id", "status", "n_tickers")
        .join(bars, "run_id", "left")
        .join(profiles, "run_id", "left")
        .select(
            "run_id",
            "status",
            "n_tickers",
            F.coalesce("n_bar_tickers", F.lit(0)).cast("bigint").alias("n_bar_tickers"),
            F.coalesce("n_bar_rows", F.lit(0)).cast("bigint").alias("n_bar_rows"),
            F.coalesce("n_profiles", F.lit(0)).cast("bigint").alias("n_profiles"),
        )
    )


def run_session_report(ingest_runs: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Per ingest run: distinct sessions it landed, and those it landed first.

    A session's first landing is the run with the earliest fetch of it
    (larger run id on a tie). Retry runs show up as runs whose first landings
    fill gaps that an earlier, aborted run left. Runs that landed nothing have
    zeros.
    """
    first = price_bars.groupBy("ticker", "bar_ts").agg(
        F.min_by("run_id", F.struct("fetched_at", F.col("run_id") * -1)).alias("run_id")
    )
    firsts = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_first_landed"))
    landed = (
        price_bars.select("run_id", "ticker", "bar_ts").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    return (
        ingest_runs.select("run_id", "status")
        .join(landed, "run_id", "left")
        .join(firsts, "run_id", "left")
        .select(
            "run_id",
            "status",
            F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
            F.coalesce("n_first_landed", F.lit(0)).cast("bigint").alias("n_first_landed"),
        )
    )


def session_date_shift_report(history: DataFrame) -> DataFrame:
    """Per ticker: rows and rows whose UTC date differs from the exchange-local date."""
    shifted = utc_session_date("bar_ts", "tz") != local_session_date("bar_ts")
    return history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(shifted, 1)).alias("n_shifted")
    )


def uk_cpi_unmatched_tickers(joined: DataFrame) -> DataFrame:
    """Tickers none of whose rows matched a UK index value in the exact-date join."""
    per_ticker = joined.groupBy("ticker").agg(F.count("uk_cpi").alias("n_matched"))
    return per_ticker.where(F.col("n_matched") == 0).select("ticker")
