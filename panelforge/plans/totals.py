"""One stored row per panel ticker: sums for the screen, and the values that a fill carries on.

Both kinds of figure merge with those of later sessions. So a run that only appends sessions needs no older panel rows, neither to
screen its tickers nor to fill their gaps, and reports on tickers read this table in place of the panel.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators import timeseries
from panelforge.plans.landing import Landing
from panelforge.schemas import MACRO_COLUMNS, PANEL_COLUMNS
from panelforge.sources import bars

PROFILE = ["sector", "div_yield", "aum"]


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per ticker and profile from rows that each sum up a part of its sessions.

    ``us_inflation_exp`` and ``uk_cpi`` are those of the last session, which after a forward fill are the last known ones.
    """
    return totals.groupBy("ticker", *PROFILE).agg(
        F.sum("n_days").alias("n_days"), F.sum("traded").alias("traded"), F.sum("n_traded").alias("n_traded"),
        *(F.max_by(c, "last_date").alias(c) for c in MACRO_COLUMNS), F.max("last_date").alias("last_date"),
    )


def ticker_totals(panel: DataFrame) -> DataFrame:
    """``ticker, sector, div_yield, aum, n_days, traded, n_traded, us_inflation_exp, uk_cpi, last_date`` of the panel's rows."""
    return merge_totals(panel.select(
        "ticker", *PROFILE, F.lit(1).cast("bigint").alias("n_days"), F.col("volume").cast("double").alias("traded"),
        F.col("volume").isNotNull().cast("bigint").alias("n_traded"), *MACRO_COLUMNS, F.col("trade_date").alias("last_date"),
    ))


def appended_sessions(land: Landing, totals: DataFrame, new_bars: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Panel rows of the tickers that only gained sessions, and the tickers that have to be computed anew.

    ``new_bars`` are the bars of files that the stored panel doesn't reflect, and ``landed`` the tickers of all such files. A ticker is
    computed anew if a session isn't later than its stored ones, if its profile has changed, if it has no stored
    rows, or if it gets its first value of a macro series, which also fills earlier rows.
    """
    joined = replace(land, latest_bars_input=bars.bars_latest_version(new_bars)).joined
    gained = joined.groupBy("ticker").agg(F.min("trade_date").alias("first_date"), *(F.count(c).alias(f"n_{c}") for c in MACRO_COLUMNS))
    stored = totals.select("ticker", "last_date", F.struct(*PROFILE).alias("stored_profile"), *MACRO_COLUMNS)
    current = land.profiles.where("profile_ok").select("ticker", F.struct(*PROFILE).alias("profile"))
    seeded = landed.select("ticker").distinct().join(land.watchlist, "ticker", "left_semi")
    known = seeded.join(current, "ticker", "left").join(stored, "ticker", "left").join(gained, "ticker", "left")
    later = F.col("first_date").isNull() | (F.col("first_date") > F.col("last_date"))
    for c in MACRO_COLUMNS:
        later &= F.col(c).isNotNull() | (F.coalesce(f"n_{c}", F.lit(0)) == 0)
    # Without a usable profile a ticker has no rows, before and after.
    unused = F.col("profile").isNull() & F.col("last_date").isNull()
    extends = F.col("last_date").isNotNull() & F.col("profile").eqNullSafe(F.col("stored_profile")) & later
    judged = known.select("ticker", F.coalesce(extends, F.lit(False)).alias("extends"), unused.alias("unused")).checkpoint(eager=True)
    carried = totals.join(judged.where("extends"), "ticker", "left_semi").select("ticker", *MACRO_COLUMNS)
    return timeseries.continue_fill(joined, carried).select(*PANEL_COLUMNS), judged.where("NOT extends AND NOT unused").select("ticker")
