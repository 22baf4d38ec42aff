-- needs: sector_rank_rows
-- Ranked daily rows within their market's sector slots.
SELECT r.trade_date, r.ticker, r.sector, r.adj_close, r.volume, r.div_yield, r.aum,
       r.us_inflation_exp, r.uk_cpi, r.sector_rank
FROM sector_rank_rows AS r
JOIN (SELECT DISTINCT market, sector, quota FROM sector_quotas) AS q
  ON q.market = CASE WHEN ends_with(lower(r.ticker), '.l') THEN 'UK' ELSE 'US' END AND q.sector = r.sector
WHERE r.sector_rank <= q.quota
