-- needs: bars_latest_version
-- Current bars with their exchange-local date.
SELECT ticker, bar_ts, tz, CAST(bar_ts AS DATE) AS trade_date
FROM bars_latest_version
