-- needs: sector_override, ticker_history_stats
-- Clean rows with their ticker's history statistics.
SELECT o.*, s.avg_volume, s.n_days
FROM sector_override AS o JOIN ticker_history_stats AS s ON s.ticker = o.ticker
