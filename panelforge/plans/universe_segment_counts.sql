-- needs: screened_assets, sector_quota_select
-- Per quota slot: quota, tickers ranked there and tickers selected.
SELECT q.market, q.sector, q.quota,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_ranked, CAST(coalesce(s.n, 0) AS BIGINT) AS n_selected
FROM (SELECT DISTINCT market, sector, quota FROM sector_quotas) AS q
LEFT JOIN (SELECT market, sector, count(*) AS n FROM screened_assets GROUP BY market, sector) AS r
  ON r.market = q.market AND r.sector = q.sector
LEFT JOIN (SELECT market, sector, count(*) AS n FROM sector_quota_select GROUP BY market, sector) AS s
  ON s.market = q.market AND s.sector = q.sector
