"""Jobs over a landing zone, one per report or table the library produces.

Every function takes ``(spark, landing_dir)`` and returns a DataFrame. Jobs
that store a layer write it under the landing's table root (see
``panelforge.sources.tables``) and return the stored rows. Reports and
selections read the stored raw panel while its recorded state matches the
landing, and otherwise derive the panel from the landed tables, so each job
gives the same rows either way and its work grows with the landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import audit, enrich, screening, timeseries
from panelforge.plans import ingest, model, rebalance, universe
from panelforge.plans.landing import Landing
from panelforge.schemas import BAR_COLUMNS
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources import bars, macro, profiles
from panelforge.sources import responses
from panelforge.sources.landing import landed_files, read_files
from panelforge.sources.tables import BucketedTable, TableStore
from panelforge.streaming.current import StreamTables, upsert_bars


def _land(spark: SparkSession, landing_dir: str, **kw) -> Landing:
    return Landing(spark, landing_dir, **kw)


def _store(spark: SparkSession, landing_dir: str) -> TableStore:
    return TableStore.for_landing(spark, landing_dir)


def _land_panel(spark: SparkSession, landing_dir: str) -> Landing:
    """A landing whose raw panel is the stored ``panel_raw`` when that reflects the landing.

    Reports and selections then read the stored layer instead of deriving the
    panel again from every landed bar; otherwise the panel is derived.
    """
    land = _land(spark, landing_dir)
    land.raw_panel_input = ingest.current_panel(land, _store(spark, landing_dir))
    return land


def _totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Totals per raw-panel ticker, which serve every report that needs no daily rows."""
    return ingest.current_totals(_land(spark, landing_dir), _store(spark, landing_dir))


def _clean_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The same with the hand-kept sector corrections."""
    return enrich.fix_sectors(_totals(spark, landing_dir), _land(spark, landing_dir).sector_fixes)


# Recorded answers -----------------------------------------------------------
def fetch_price_histories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bars that the provider's recorded answers land for the seeded symbols."""
    land = _land(spark, landing_dir)
    return responses.land_histories(land.table("provider_responses"), land.watchlist)


def fetch_macro_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Downloads that the statistics service's recorded answers land."""
    return responses.land_macro(_land(spark, landing_dir).table("macro_responses"))


# Landing checks ------------------------------------------------------------
def watchlist_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The seed list as typed, every row kept."""
    return _land(spark, landing_dir).watchlist


def watchlist_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seed values listed more than once or padded with white space."""
    return audit.watchlist_check(_land(spark, landing_dir).watchlist)


def duplicate_bar_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed ticker: repeated sessions and exact copies across runs."""
    return audit.duplicate_bar_report(_land(spark, landing_dir).price_bars)


def restated_bar_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed ticker: sessions whose close a later fetch restated."""
    return audit.restated_bar_report(_land(spark, landing_dir).price_bars)


def landing_counts_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per exchange zone: rows, and sketched distinct tickers and sessions."""
    return audit.landing_counts_approx(_land(spark, landing_dir).price_bars)


def run_landing_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per ingest run: requested symbols against landed bars and profiles."""
    land = _land(spark, landing_dir)
    return audit.run_landing_report(land.table("ingest_runs"), land.price_bars, land.table("asset_profiles"))


def run_session_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per ingest run: sessions landed, and sessions it landed first."""
    land = _land(spark, landing_dir)
    return audit.run_session_report(land.table("ingest_runs"), land.price_bars)


def bars_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed bars that cannot be clean daily bars, stored with their reason."""
    flagged = bars.bars_quarantine(_land(spark, landing_dir).price_bars)
    return _store(spark, landing_dir).replace(flagged, "bars_quarantine")


def ingested_not_seeded(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed tickers missing from the seed list."""
    land = _land(spark, landing_dir)
    return audit.ingested_not_seeded(land.price_bars, land.watchlist)


# Current bars and profiles -------------------------------------------------
def bars_latest_version(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert the landed bars into the stored current-bars table and return it.

    The file listing tells which files were not merged before. Only these are read, and only the buckets of their
    symbols are rewritten; without any the table stays as it is. The merge keeps, per (ticker, bar_ts), the latest fetch; it is
    idempotent, so files of a run that stopped before recording them are merged again. Files that changed or went away cause a rebuild.
    """
    store = _store(spark, landing_dir)
    table = BucketedTable(spark, store.path("bars_current"))
    ensure_checkpoint_dir(spark)
    files = landed_files(spark, landing_dir, "price_bars").checkpoint(eager=True)
    merged = store.read("bars_current_files") if table.exists() and store.exists("bars_current_files") else None
    if merged is None or not merged.join(files, "version", "left_anti").isEmpty():
        table.replace_all(table.with_bucket(bars.bars_latest_version(_land(spark, landing_dir).price_bars)))
    else:
        new = [r.path for r in files.join(merged, "version", "left_anti").collect()]
        if not new:
            return table.read().select(*BAR_COLUMNS)
        upsert_bars(read_files(spark, "price_bars", new), table)
    store.replace(files, "bars_current_files")
    return table.read().select(*BAR_COLUMNS)


def price_history_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current close and volume of every seeded symbol."""
    return _land(spark, landing_dir).history


def date_range_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current bars inside the requested history window."""
    land = _land(spark, landing_dir)
    return bars.date_range_filter(land.latest_bars, land.start, land.end)


def session_date_utc(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current bars with their UTC trade date."""
    land = _land(spark, landing_dir)
    return timeseries.with_trade_date(land.latest_bars, "utc").select("ticker", "bar_ts", "tz", "trade_date")


def session_date_local(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current bars with their exchange-local trade date."""
    land = _land(spark, landing_dir)
    return timeseries.with_trade_date(land.latest_bars, "local").select("ticker", "bar_ts", "tz", "trade_date")


def session_date_shift_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per seeded ticker: sessions whose UTC date differs from the exchange date."""
    return audit.session_date_shift_report(_land(spark, landing_dir).history_in_window)


def asset_profile_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed profiles parsed into key-value maps, with a validity flag."""
    return profiles.asset_profile_scan(_land(spark, landing_dir).table("asset_profiles"))


def profile_defaults(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per ticker: sector, dividend yield and size from its latest profile."""
    return _land(spark, landing_dir).profiles


def ingest_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Status of every seed value; fails when no ticker is ok."""
    ensure_checkpoint_dir(spark)
    status = _land(spark, landing_dir).status().checkpoint(eager=True)
    if status.where(F.col("status") == "ok").isEmpty():
        raise ingest.NoTickerIngestedError("no seeded ticker is ok")
    return status


# Macro series --------------------------------------------------------------
def macro_series_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dated observations of each series from its latest usable download."""
    return _land(spark, landing_dir).macro_long


def macro_download_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per series: downloads, usable ones, the chosen one and its completeness."""
    return macro.macro_download_check(_land(spark, landing_dir).downloads)


def publication_lag(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Macro observations with the UK index lagged one observation."""
    return _land(spark, landing_dir).macro_lagged


def macro_align(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per date with the inflation expectation and the lagged UK index."""
    return _land(spark, landing_dir).macro_wide


# Panel stages --------------------------------------------------------------
def profile_attach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seeded bars in the window with their ticker's profile attributes."""
    return _land(spark, landing_dir).attached


def macro_left_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Panel rows with macro values joined on the exact date."""
    return _land(spark, landing_dir).joined


def macro_asof_attach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Panel rows with the latest macro values dated on or before each row."""
    land = _land(spark, landing_dir)
    return timeseries.macro_asof_attach(land.dated, land.macro_wide)


def forward_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Panel rows after the forward fill of the macro columns."""
    return _land(spark, landing_dir).forward_filled


def backward_fill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Panel rows after both fills."""
    return _land(spark, landing_dir).backward_filled


def drop_missing_macro(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Filled panel rows without a NULL required macro value."""
    return _land(spark, landing_dir).panel()


def uk_cpi_unmatched_tickers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tickers whose dates never meet a published UK index value."""
    return audit.uk_cpi_unmatched_tickers(_land(spark, landing_dir).joined)


def ingest_panel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build, check and store the raw panel (UTC trade dates); returns table ``panel_raw``."""
    return ingest.run_ingest(_land(spark, landing_dir), _store(spark, landing_dir)).panel


def ingest_panel_local(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw panel with exchange-local trade dates; stored as ``panel_raw_local``."""
    land = _land(spark, landing_dir, mode="local")
    return ingest.run_ingest(land, _store(spark, landing_dir), table="panel_raw_local", csv_name=None).panel


def ingest_panel_no_lookahead(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw panel without the backward fill; stored as ``panel_raw_pit``."""
    land = _land(spark, landing_dir)
    return ingest.run_ingest(land, _store(spark, landing_dir), lookahead=False, csv_name=None).panel


def ingest_panel_resume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bring table ``panel_raw`` up to date, recomputing only tickers touched by new runs."""
    return ingest.run_ingest_resume(_land(spark, landing_dir), _store(spark, landing_dir))


def panel_csv_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the raw panel as CSV files sorted by ticker and date; returns them read back."""
    land = _land_panel(spark, landing_dir)
    store = _store(spark, landing_dir)
    store.export_csv(land.panel(), "panel_csv", ["ticker", "trade_date"])
    return store.read_csv("panel_csv")


# Audit of the raw panel -----------------------------------------------------
def ingest_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows and distinct tickers of the raw panel."""
    return audit.ingest_summary(_land_panel(spark, landing_dir).panel())


def market_split_regex(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw-panel tickers split by the console's '.L' pattern."""
    return audit.market_split(_totals(spark, landing_dir), match="regex")


def market_split_suffix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw-panel tickers split by the '.L' suffix in any case."""
    return audit.market_split(_totals(spark, landing_dir), match="suffix")


def unknown_sector_tickers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw-panel tickers whose profile gave no sector."""
    return audit.unknown_sector_tickers(_totals(spark, landing_dir))


def seed_not_ingested(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seed values with no raw-panel row."""
    return audit.seed_not_ingested(_land(spark, landing_dir).watchlist, _totals(spark, landing_dir))


def audit_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The three audit lists stacked as (check, ticker).

    Both panel-based lists need only the panel's distinct (ticker, sector)
    pairs, a table of about one row per symbol; it is derived once and
    checkpointed, so the panel is built once for the whole report.
    """
    land = _land(spark, landing_dir)
    ensure_checkpoint_dir(spark)
    panel = _totals(spark, landing_dir).select("ticker", "sector").checkpoint(eager=True)
    return audit.audit_report(
        audit.seed_not_ingested(land.watchlist, panel),
        audit.ingested_not_seeded(land.price_bars, land.watchlist),
        audit.unknown_sector_tickers(panel),
    )


# Clean layer and screen ------------------------------------------------------
def sector_override(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw panel rows with the hand-kept sector corrections."""
    return _land_panel(spark, landing_dir).clean()


def clean_panel_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create table ``panel_clean`` only if absent; returns its stored rows."""
    land = _land_panel(spark, landing_dir)
    return universe.build_clean(land, _store(spark, landing_dir))


def segment_label(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Segment of each clean (ticker, sector)."""
    return screening.segment_label(_land_panel(spark, landing_dir).clean())


def ticker_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per clean (ticker, sector): largest size, mean volume, days."""
    return screening.metrics_of_totals(_clean_totals(spark, landing_dir))


def ticker_history_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per clean ticker: mean volume and days."""
    return screening.metrics_of_totals(_clean_totals(spark, landing_dir), by=("ticker",)).drop("max_aum")


def eligible_tickers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per clean (ticker, sector): screen inputs, segment and verdict."""
    return screening.eligible_tickers(ticker_metrics(spark, landing_dir))


def quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per segment: symbols and symbols passing the screen."""
    return screening.quality_report(eligible_tickers(spark, landing_dir))


def stats_join_back(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean rows with their ticker's history statistics."""
    return screening.stats_join_back(_land_panel(spark, landing_dir).clean())


def eligibility_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean daily rows passing the screen."""
    return _land_panel(spark, landing_dir).eligible_rows()


def sector_rank_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Screened daily rows ranked by size within sector and market."""
    return screening.sector_rank_rows(_land_panel(spark, landing_dir).eligible_rows())


def sector_rank_assets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Screened tickers ranked by size within sector and market."""
    return screening.sector_rank_assets(_land_panel(spark, landing_dir).eligible_rows())


def sector_quota_select(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Top-ranked screened tickers within each market's sector slots."""
    land = _land_panel(spark, landing_dir)
    return screening.sector_quota_select(land.eligible_rows(), land.sector_quotas)


def universe_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The selection by daily row; replaces table ``universe``."""
    land = _land_panel(spark, landing_dir)
    return universe.run_universe_rows(land, _store(spark, landing_dir)).universe


def universe_assets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The selection by asset; replaces table ``universe_assets``."""
    return universe.run_universe_assets(_land_panel(spark, landing_dir), _store(spark, landing_dir))


def universe_asset_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Full clean history of the selected assets; replaces table ``universe_history``."""
    return universe.run_universe_history(_land_panel(spark, landing_dir), _store(spark, landing_dir))


def universe_segment_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per quota slot: quota, ranked tickers and selected tickers."""
    land = _land_panel(spark, landing_dir)
    ensure_checkpoint_dir(spark)
    assets = screening.screened_assets(land.eligible_rows()).checkpoint(eager=True)
    selected = screening.select_assets(assets, land.sector_quotas)
    return screening.universe_segment_counts(land.sector_quotas, assets, selected)



# Monthly rebalance ------------------------------------------------------------
def monthly_rebalance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The selection by asset after landing the recorded answers; its tables are stored under ``rebalance/``."""
    land, store = _land(spark, landing_dir), TableStore(spark, _store(spark, landing_dir).path("rebalance"))
    return rebalance.run_rebalance(land, store, land.table("provider_responses"), land.table("macro_responses"))


def clean_panel_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild table ``panel_clean`` from current data; returns its stored rows."""
    return universe.refresh_clean(_land_panel(spark, landing_dir), _store(spark, landing_dir))


def universe_turnover(
    spark: SparkSession,
    landing_dir: str,
    previous: dt.datetime = dt.datetime(2027, 1, 3, tzinfo=dt.timezone.utc),
    current: dt.datetime = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Symbols that entered or left the selection between two cut-offs."""
    return rebalance.turnover(
        *(rebalance.selection_at(spark, landing_dir, cutoff) for cutoff in (previous, current))
    )


def universe_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The selection by asset as of every month end, from the history known by then."""
    land = _land_panel(spark, landing_dir)
    return rebalance.selection_by_month(land.clean(), land.sector_quotas)


def universe_monthly_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly closes and returns of the selected assets."""
    return rebalance.monthly_returns(universe_asset_history(spark, landing_dir))


def universe_return_covariance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Covariance and correlation of monthly returns for every pair of selected assets."""
    return rebalance.return_covariance(universe_monthly_returns(spark, landing_dir))


def portfolio_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What the monthly rebalanced universe would have earned, each month holding what was selected before it."""
    land = _land_panel(spark, landing_dir)
    clean = land.clean()
    return rebalance.backtest(rebalance.selection_by_month(clean, land.sector_quotas), rebalance.monthly_returns(clean))


def model_training_set(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per selected asset and month: what was known then and the next month's return; replaces table ``model_training``."""
    history = universe_asset_history(spark, landing_dir)
    return _store(spark, landing_dir).replace(model.training_set(history, _land(spark, landing_dir).macro_wide), "model_training")


def return_forecast(spark: SparkSession, landing_dir: str, first_month: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Forecast of each selected asset's next monthly return, for every month from ``first_month`` on."""
    return model.forecast_returns(model_training_set(spark, landing_dir), first_month)


def portfolio_weights(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weights of the selected assets that make the portfolio's monthly return vary least."""
    return model.portfolio_weights(universe_monthly_returns(spark, landing_dir))


def universe_exclusion_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per seeded symbol: whether it is in the universe and, if not, at which step it dropped out."""
    land = _land_panel(spark, landing_dir)
    return rebalance.exclusion_report(land.status(), land.clean(), land.sector_quotas, land.policy)


def panel_gap_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sessions without a bar inside each seeded symbol's history."""
    land = _land(spark, landing_dir)
    return rebalance.gap_report(land.history_in_window, land.table("exchange_holidays"))


# Streams ----------------------------------------------------------------------
def bars_stream_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current-bars table kept up to date from the bar landing read as a stream."""
    return StreamTables(spark, landing_dir).run_bars()


def profile_stream_latest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current profile attributes kept up to date from the profile landing read as a stream."""
    return StreamTables(spark, landing_dir).run_profiles()


def panel_stream_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw panel kept current as bars and profiles land, both read as streams."""
    return StreamTables(spark, landing_dir).run_panel()
