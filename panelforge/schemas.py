"""Fixed schemas of the landed tables and of the panel layers.

Every source is read with one of these schemas instead of an inferred one, so a
changed landing fails loudly at the scan rather than silently changing types.
"""

from pyspark.sql import types as T

WATCHLIST = T.StructType([T.StructField("ticker", T.StringType())])

PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("tz", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ASSET_PROFILES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

MACRO_DOWNLOADS = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MACRO_RESPONSES = T.StructType([T.StructField("response_id", T.LongType()), *MACRO_DOWNLOADS.fields[1:]])

PROVIDER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("n_tickers", T.IntegerType()),
    ]
)

SECTOR_FIXES = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("sector", T.StringType())]
)

SECTOR_QUOTAS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("quota", T.IntegerType()),
    ]
)

EXCHANGE_HOLIDAYS = T.StructType(
    [T.StructField("tz", T.StringType()), T.StructField("holiday_date", T.DateType())]
)

LANDING = {
    "watchlist": WATCHLIST,
    "price_bars": PRICE_BARS,
    "asset_profiles": ASSET_PROFILES,
    "macro_downloads": MACRO_DOWNLOADS,
    "ingest_runs": INGEST_RUNS,
    "sector_fixes": SECTOR_FIXES,
    "sector_quotas": SECTOR_QUOTAS,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
    "provider_responses": PROVIDER_RESPONSES,
    "macro_responses": MACRO_RESPONSES,
}

# The nine columns of the raw and clean panel layers, in stored order.
PANEL_COLUMNS = [
    "trade_date",
    "ticker",
    "sector",
    "adj_close",
    "volume",
    "div_yield",
    "aum",
    "us_inflation_exp",
    "uk_cpi",
]

PANEL = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("div_yield", T.DoubleType()),
        T.StructField("aum", T.LongType()),
        T.StructField("us_inflation_exp", T.DoubleType()),
        T.StructField("uk_cpi", T.DoubleType()),
    ]
)

BAR_COLUMNS = [f.name for f in PRICE_BARS.fields]
MACRO_COLUMNS = ["us_inflation_exp", "uk_cpi"]
