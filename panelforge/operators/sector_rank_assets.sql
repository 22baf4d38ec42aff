-- needs: screened_assets
-- Screened tickers numbered within (sector, market) by size; ticker breaks ties.
SELECT *, CAST(row_number() OVER (PARTITION BY sector, market ORDER BY aum DESC NULLS LAST, ticker) AS INTEGER) AS sector_rank
FROM screened_assets
