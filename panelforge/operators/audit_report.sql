-- needs: seed_not_ingested, ingested_not_seeded, unknown_sector_tickers
-- The three audit lists stacked as (check, ticker).
SELECT 'seed_not_ingested' AS "check", ticker FROM seed_not_ingested
UNION ALL SELECT 'ingested_not_seeded', ticker FROM ingested_not_seeded
UNION ALL SELECT 'unknown_sector', ticker FROM unknown_sector_tickers
