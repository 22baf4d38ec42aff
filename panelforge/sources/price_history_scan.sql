-- needs: bars_latest_version
-- Current close and volume of symbols exactly equal to a watchlist value.
SELECT ticker, bar_ts, tz, close AS adj_close, volume
FROM bars_latest_version
WHERE ticker IN (SELECT ticker FROM watchlist)
