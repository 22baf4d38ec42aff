-- needs: history_in_window, profile_defaults
-- Ingest status of every distinct seed value.
SELECT s.ticker,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' WHEN coalesce(p.profile_ok, false) THEN 'ok' ELSE 'error' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_bars
FROM (SELECT DISTINCT ticker FROM watchlist) AS s
LEFT JOIN (SELECT ticker, count(*) AS n FROM history_in_window GROUP BY ticker) AS c ON c.ticker = s.ticker
LEFT JOIN profile_defaults AS p ON p.ticker = s.ticker
