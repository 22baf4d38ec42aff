-- needs: sector_rank_assets
-- Ranked tickers within their market's sector slots.
SELECT r.ticker, r.sector, r.segment, r.market, r.aum, r.sector_rank, q.quota
FROM sector_rank_assets AS r
JOIN (SELECT DISTINCT market, sector, quota FROM sector_quotas) AS q
  ON q.market = r.market AND q.sector = r.sector
WHERE r.sector_rank <= q.quota
