-- needs: eligible_tickers
-- Per segment: symbols and symbols passing the screen.
SELECT segment, count(*) AS n_total, count(*) FILTER (WHERE passes) AS n_passing
FROM eligible_tickers GROUP BY segment
