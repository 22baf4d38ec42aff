-- needs: sector_override
-- Per clean (ticker, sector): largest size, mean volume, rows.
SELECT ticker, sector, max(aum) AS max_aum, avg(volume) AS avg_volume, count(*) AS n_days
FROM sector_override GROUP BY ticker, sector
