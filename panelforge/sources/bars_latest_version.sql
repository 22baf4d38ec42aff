-- Current version of each landed session: latest fetch, then larger run id; NaN prices as NULL.
SELECT ticker, bar_ts, tz,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, dividends, stock_splits, run_id, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM price_bars
) AS versions
WHERE rn = 1
