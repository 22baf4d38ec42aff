-- needs: ingest_status, sector_override, ticker_history_stats, sector_quota_select
-- Per seeded ticker: the first step at which it left the selection.
SELECT s.ticker,
       CASE WHEN s.status = 'empty' THEN 'no_bars'
            WHEN s.status = 'error' THEN 'bad_profile'
            WHEN h.ticker IS NULL THEN 'no_macro'
            WHEN h.n_days < 2300 THEN 'short_history'
            WHEN c.sector IS DISTINCT FROM 'ETF' AND coalesce(c.aum, 0) < CASE WHEN s.market = 'UK' THEN 3500000000 ELSE 15000000000 END THEN 'too_small'
            WHEN c.sector IS DISTINCT FROM 'ETF' AND coalesce(h.avg_volume, 0) < 250000 THEN 'illiquid'
            WHEN NOT EXISTS (SELECT 1 FROM sector_quotas AS q WHERE q.market = s.market AND q.sector = c.sector) THEN 'no_slots'
            WHEN NOT EXISTS (SELECT 1 FROM sector_quota_select AS u WHERE u.ticker = s.ticker) THEN 'outranked'
            ELSE 'selected' END AS outcome,
       s.market, c.sector, c.aum, h.avg_volume, h.n_days
FROM (SELECT *, CASE WHEN ends_with(lower(ticker), '.l') THEN 'UK' ELSE 'US' END AS market FROM ingest_status) AS s
LEFT JOIN (SELECT DISTINCT ticker, sector, aum FROM sector_override) AS c ON c.ticker = s.ticker
LEFT JOIN ticker_history_stats AS h ON h.ticker = s.ticker
