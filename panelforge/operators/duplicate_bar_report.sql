-- Per landed ticker: rows, sessions, repeated sessions, exact copies and runs.
SELECT s.ticker, s.n_rows, s.n_sessions, s.n_repeated_sessions,
       s.n_rows - d.n_distinct AS n_exact_repeats, r.n_runs
FROM (SELECT ticker, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_sessions,
             count(*) FILTER (WHERE n > 1) AS n_repeated_sessions
      FROM (SELECT ticker, bar_ts, count(*) AS n FROM price_bars GROUP BY ticker, bar_ts) AS per_session
      GROUP BY ticker) AS s
JOIN (SELECT ticker, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM price_bars) AS whole GROUP BY ticker) AS d
  ON d.ticker = s.ticker
JOIN (SELECT ticker, count(DISTINCT run_id) AS n_runs FROM price_bars GROUP BY ticker) AS r
  ON r.ticker = s.ticker
