-- needs: sector_override
-- Per clean ticker: mean volume and rows.
SELECT ticker, avg(volume) AS avg_volume, count(*) AS n_days FROM sector_override GROUP BY ticker
