-- needs: bars_latest_version
-- Current bars with the UTC calendar date of their exchange-local midnight.
SELECT ticker, bar_ts, tz, CAST(timezone('UTC', timezone(tz, bar_ts)) AS DATE) AS trade_date
FROM bars_latest_version
