-- Per ingest run: requested symbols against landed bars and profiles.
SELECT r.run_id, r.status, r.n_tickers,
       CAST(coalesce(b.n_bar_tickers, 0) AS BIGINT) AS n_bar_tickers,
       CAST(coalesce(b.n_bar_rows, 0) AS BIGINT) AS n_bar_rows,
       CAST(coalesce(p.n_profiles, 0) AS BIGINT) AS n_profiles
FROM ingest_runs AS r
LEFT JOIN (SELECT run_id, count(DISTINCT ticker) AS n_bar_tickers, count(*) AS n_bar_rows
           FROM price_bars GROUP BY run_id) AS b ON b.run_id = r.run_id
LEFT JOIN (SELECT run_id, count(*) AS n_profiles FROM asset_profiles GROUP BY run_id) AS p ON p.run_id = r.run_id
