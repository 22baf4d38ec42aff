-- Per ingest run: distinct sessions landed, and sessions whose earliest fetch was this run.
SELECT r.run_id, r.status,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_sessions,
       CAST(coalesce(f.n, 0) AS BIGINT) AS n_first_landed
FROM ingest_runs AS r
LEFT JOIN (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, ticker, bar_ts FROM price_bars) AS d GROUP BY run_id) AS l
  ON l.run_id = r.run_id
LEFT JOIN (
    SELECT run_id, count(*) AS n FROM (
        SELECT run_id, row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY fetched_at, run_id DESC) AS rn
        FROM price_bars
    ) AS ranked WHERE rn = 1 GROUP BY run_id
) AS f ON f.run_id = r.run_id
