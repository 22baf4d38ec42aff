"""Default parameters of the ingest and of the universe screen.

Thresholds are plain parameters; sector corrections and quotas are data
(the ``sector_fixes`` and ``sector_quotas`` tables), so changing the policy
never needs a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# First session requested from the provider; the end is the run's date, exclusive.
HISTORY_START = dt.date(2016, 1, 1)

# Macro series ids as downloaded, and the panel column each one becomes.
SERIES_INFLATION_EXPECTATION = "BEI10Y"
SERIES_UK_PRICE_INDEX = "UKCPIM"
MACRO_SERIES_COLUMNS = {
    SERIES_INFLATION_EXPECTATION: "us_inflation_exp",
    SERIES_UK_PRICE_INDEX: "uk_cpi",
}
# Series the ingest cannot run without.
REQUIRED_SERIES = (SERIES_INFLATION_EXPECTATION, SERIES_UK_PRICE_INDEX)
# Publication lag, in observations, applied to a series before alignment.
DEFAULT_LAGS = {SERIES_UK_PRICE_INDEX: 1}

# Exchange zones a clean bar may carry.
KNOWN_ZONES = ("America/New_York", "Europe/London")

# Provider defaults for absent profile keys.
UNKNOWN_SECTOR = "Unknown"
ETF_SECTOR = "ETF"


@dataclass(frozen=True)
class ScreenPolicy:
    """Size, liquidity and history bounds of the universe screen (all inclusive)."""

    min_days: int = 2300
    us_min_aum: int = 15_000_000_000
    uk_min_aum: int = 3_500_000_000
    min_avg_volume: float = 250_000.0
    required_macro: tuple[str, ...] = field(default=("us_inflation_exp",))


DEFAULT_POLICY = ScreenPolicy()
