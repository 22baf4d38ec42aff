"""Enrichment of bars with profile attributes and of the panel with sector corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.schemas import PANEL_COLUMNS


def profile_attach(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Copy each ticker's snapshot attributes onto all its bars.

    Only tickers whose latest profile is usable survive; bars of the others are
    lost. Both sides are keyed by ticker; Spark picks the join strategy from
    runtime sizes (adaptive execution broadcasts the profiles when they are
    small enough and falls back to a shuffled join otherwise).
    """
    attrs = profiles.where(F.col("profile_ok")).select("ticker", "sector", "div_yield", "aum")
    return history.join(attrs, on="ticker", how="inner").select(
        "ticker", "bar_ts", "tz", "adj_close", "volume", "sector", "div_yield", "aum"
    )


def sector_fix_table(sector_fixes: DataFrame) -> DataFrame:
    """One correction per ticker: repeated rows count once, and the smallest sector
    in code-point order wins when a ticker is listed with several."""
    return sector_fixes.groupBy("ticker").agg(F.min("sector").alias("fixed_sector"))


def sector_override(panel: DataFrame, sector_fixes: DataFrame) -> DataFrame:
    """Replace the sector of every listed ticker (exact, case-sensitive match).

    The listed sector wins whatever the row's own value, NULL included. Other
    rows pass unchanged and the row count is kept.
    """
    return fix_sectors(panel, sector_fixes).select(*PANEL_COLUMNS)


def fix_sectors(rows: DataFrame, sector_fixes: DataFrame) -> DataFrame:
    """The same correction for any rows with a ticker and a sector."""
    joined = rows.join(sector_fix_table(sector_fixes), on="ticker", how="left")
    return joined.withColumn("sector", F.coalesce("fixed_sector", "sector")).drop("fixed_sector")
