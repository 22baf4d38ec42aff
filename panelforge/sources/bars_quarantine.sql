-- Landed bars failing a check, with the first failing reason; a NaN close reported as NULL.
SELECT ticker, bar_ts, tz, open, high, low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, dividends, stock_splits, run_id, fetched_at, reason
FROM (
    SELECT *,
           CASE WHEN close IS NULL OR isnan(close) THEN 'missing_close'
                WHEN volume IS NULL THEN 'missing_volume'
                WHEN tz NOT IN ('America/New_York', 'Europe/London') THEN 'bad_zone'
                WHEN bar_ts <> CAST(CAST(bar_ts AS DATE) AS TIMESTAMP) THEN 'not_midnight'
           END AS reason
    FROM price_bars
) AS checked
WHERE reason IS NOT NULL
