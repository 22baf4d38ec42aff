"""Lazy stages of the panel built from one landing zone.

``Landing`` names each intermediate result of the ingest once, as a lazy
DataFrame, so jobs and reports compose the same plan instead of re-deriving it.
Nothing here runs a Spark job; the jobs in ``panelforge.plans.ingest`` and
``panelforge.plans.universe`` decide what is materialised.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import enrich, screening, timeseries
from panelforge.policy import DEFAULT_LAGS, DEFAULT_POLICY, HISTORY_START, ScreenPolicy
from panelforge.sources import bars, landing, macro, profiles


@dataclass
class Landing:
    """Lazy view of the tables landed in ``landing_dir`` and of the panel derived from them.

    ``end`` is the run's date (exclusive end of the history window); it
    defaults to today. ``mode`` picks the trade date: ``'utc'`` (the stored
    reading) or ``'local'`` (the exchange's own date).
    """

    spark: SparkSession
    landing_dir: str
    end: dt.date = field(default_factory=dt.date.today)
    start: dt.date = HISTORY_START
    mode: str = "utc"
    policy: ScreenPolicy = DEFAULT_POLICY
    lags: dict = field(default_factory=lambda: dict(DEFAULT_LAGS))
    # Only what was fetched at or before this instant counts, to see the landing as it was then.
    fetched_until: dt.datetime | None = None
    # Optional already-current inputs (e.g. maintained by a stream) replacing
    # the versions derived from the landed files.
    latest_bars_input: DataFrame | None = None
    profiles_input: DataFrame | None = None
    # Rows of landed tables that are not in the landing's own files yet, by table name.
    fetched: dict[str, DataFrame] = field(default_factory=dict)
    # A stored raw panel known to reflect this landing (see plans.ingest.current_panel).
    raw_panel_input: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        rows = landing.read_landing(self.spark, self.landing_dir, name)
        if name in self.fetched:
            rows = rows.unionByName(self.fetched[name])
        if self.fetched_until is not None and "fetched_at" in rows.columns:
            rows = rows.where(F.col("fetched_at") <= F.lit(self.fetched_until))
        return rows

    # Sources -------------------------------------------------------------
    @cached_property
    def watchlist(self) -> DataFrame:
        return landing.watchlist_scan(self.spark, self.landing_dir)

    @cached_property
    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    @cached_property
    def latest_bars(self) -> DataFrame:
        if self.latest_bars_input is not None:
            return self.latest_bars_input
        return bars.bars_latest_version(self.price_bars)

    @cached_property
    def history(self) -> DataFrame:
        return bars.price_history_scan(self.latest_bars, self.watchlist)

    @cached_property
    def history_in_window(self) -> DataFrame:
        return bars.date_range_filter(self.history, self.start, self.end)

    @cached_property
    def profiles(self) -> DataFrame:
        if self.profiles_input is not None:
            return self.profiles_input
        return profiles.profile_defaults(self.table("asset_profiles"))

    @cached_property
    def downloads(self) -> DataFrame:
        return self.table("macro_downloads")

    @cached_property
    def macro_long(self) -> DataFrame:
        return macro.macro_series_scan(self.downloads)

    @cached_property
    def macro_lagged(self) -> DataFrame:
        return timeseries.publication_lag(self.macro_long, self.lags)

    @cached_property
    def macro_wide(self) -> DataFrame:
        return timeseries.macro_align(self.macro_lagged)

    # Panel stages --------------------------------------------------------
    @cached_property
    def attached(self) -> DataFrame:
        """Seeded bars in the window with their ticker's profile attributes."""
        return enrich.profile_attach(self.history_in_window, self.profiles)

    @cached_property
    def dated(self) -> DataFrame:
        return timeseries.with_trade_date(self.attached, self.mode)

    @cached_property
    def joined(self) -> DataFrame:
        """Panel rows with macro values joined on the exact date, before any fill."""
        return timeseries.macro_left_join(self.dated, self.macro_wide)

    @cached_property
    def forward_filled(self) -> DataFrame:
        return timeseries.forward_fill(self.joined)

    @cached_property
    def backward_filled(self) -> DataFrame:
        return timeseries.backward_fill(self.forward_filled)

    def panel(self, lookahead: bool = True) -> DataFrame:
        """The raw panel: filled, then rows still missing a required macro value dropped.

        With ``lookahead=False`` the backward fill is skipped, so no row carries
        a macro value dated after it.
        """
        if lookahead and self.raw_panel_input is not None:
            return self.raw_panel_input
        filled = self.backward_filled if lookahead else self.forward_filled
        return timeseries.drop_missing_macro(filled, self.policy.required_macro)

    # Clean layer and screen ----------------------------------------------
    @cached_property
    def sector_fixes(self) -> DataFrame:
        return self.table("sector_fixes")

    @cached_property
    def sector_quotas(self) -> DataFrame:
        return self.table("sector_quotas")

    def clean(self, raw: DataFrame | None = None) -> DataFrame:
        """The clean layer: the raw panel with the hand-kept sector corrections."""
        return enrich.sector_override(self.panel() if raw is None else raw, self.sector_fixes)

    def eligible_rows(self, clean: DataFrame | None = None) -> DataFrame:
        return screening.eligibility_filter(self.clean() if clean is None else clean, self.policy)

    def status(self) -> DataFrame:
        """Ingest status of every distinct seed value."""
        return ingest_status(self.watchlist, self.history_in_window, self.profiles)


def ingest_status(watchlist: DataFrame, history_in_window: DataFrame, profile_attrs: DataFrame) -> DataFrame:
    """Classify each distinct seed value as 'ok', 'empty' (no bars in the window) or 'error'.

    'error' means bars exist but the latest profile is missing or invalid.
    Only 'ok' tickers reach the panel.
    """
    counts = history_in_window.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    prof = profile_attrs.select("ticker", "profile_ok")
    seeds = watchlist.select("ticker").distinct()
    joined = seeds.join(counts, "ticker", "left").join(prof, "ticker", "left")
    n_bars = F.coalesce("n_bars", F.lit(0)).cast("bigint")
    status = (
        F.when(n_bars == 0, F.lit("empty"))
        .when(F.coalesce(F.col("profile_ok"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    return joined.select("ticker", status.alias("status"), n_bars.alias("n_bars"))
