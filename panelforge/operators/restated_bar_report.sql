-- Per landed ticker: sessions with two or more distinct closes across fetches, and the largest spread.
SELECT ticker, count(*) AS n_sessions,
       count(*) FILTER (WHERE n_closes > 1) AS n_restated,
       coalesce(max(spread), 0.0) AS max_close_spread
FROM (
    SELECT ticker, bar_ts,
           count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END) AS n_closes,
           max(CASE WHEN isnan(close) THEN NULL ELSE close END) - min(CASE WHEN isnan(close) THEN NULL ELSE close END) AS spread
    FROM price_bars GROUP BY ticker, bar_ts
) AS per_session
GROUP BY ticker
