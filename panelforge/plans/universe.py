"""Universe jobs: clean layer, quality report and the two selections.

The clean layer is created only when absent (an existing layer is kept even
when stale, so a hand-corrected clean layer survives reruns); the selections
read current data, never a stale layer, and replace their own output tables on
every run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelforge.operators import screening
from panelforge.plans.landing import Landing
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import TableStore

log = logging.getLogger(__name__)


def build_clean(land: Landing, store: TableStore, raw: DataFrame | None = None) -> DataFrame:
    """Create table ``panel_clean`` only if it does not exist; return its stored rows."""
    return store.create_if_absent(land.clean(raw), "panel_clean")


def refresh_clean(land: Landing, store: TableStore) -> DataFrame:
    """Replace table ``panel_clean`` by the clean layer of the current landing; return its stored rows."""
    return store.replace(land.clean(), "panel_clean")


@dataclass
class UniverseResult:
    universe: DataFrame
    quality: DataFrame


def run_universe_rows(land: Landing, store: TableStore, clean: DataFrame | None = None) -> UniverseResult:
    """Select the universe by daily row and replace table ``universe``.

    Also creates the clean layer if there is none, and produces the per-segment
    quality report as a side report.
    """
    if clean is None:
        build_clean(land, store)
        clean = land.clean()
    quality = screening.quality_report(
        screening.eligible_tickers(screening.ticker_metrics(clean), land.policy)
    )
    for r in quality.collect():
        log.info("quality %s: %d of %d pass", r["segment"], r["n_passing"], r["n_total"])
    rows = screening.universe_rows(land.eligible_rows(clean), land.sector_quotas)
    return UniverseResult(universe=store.replace(rows, "universe"), quality=quality)


def run_universe_assets(land: Landing, store: TableStore, clean: DataFrame | None = None) -> DataFrame:
    """Select the universe by asset and replace table ``universe_assets``."""
    clean = land.clean() if clean is None else clean
    selected = screening.sector_quota_select(land.eligible_rows(clean), land.sector_quotas)
    return store.replace(selected, "universe_assets")


def run_universe_history(land: Landing, store: TableStore, clean: DataFrame | None = None) -> DataFrame:
    """Full clean history of the selected assets; replaces table ``universe_history``.

    The clean layer feeds both the selection and the history join, so it is
    checkpointed once instead of being derived twice from the landing.
    """
    if clean is None:
        ensure_checkpoint_dir(land.spark)
        clean = land.clean().checkpoint(eager=True)
    selected = run_universe_assets(land, store, clean)
    return store.replace(screening.universe_asset_history(clean, selected), "universe_history")
