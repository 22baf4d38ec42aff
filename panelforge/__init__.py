"""panelforge: a Spark-native market-data panel, audit and universe-selection library.

The library turns landed provider files (daily bars, profile snapshots, macro
downloads) into a daily panel of prices, asset attributes and gap-filled macro
series, audits it against a hand-kept watchlist, and selects an investment
universe with size, liquidity and history screens and per-sector quotas.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.2.0"
