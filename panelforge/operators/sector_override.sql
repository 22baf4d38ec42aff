-- needs: ingest_panel
-- Raw panel rows with the hand-kept sector corrections (smallest sector per listed ticker).
SELECT p.trade_date, p.ticker, coalesce(f.sector, p.sector) AS sector, p.adj_close, p.volume,
       p.div_yield, p.aum, p.us_inflation_exp, p.uk_cpi
FROM ingest_panel AS p
LEFT JOIN (SELECT ticker, min(sector) AS sector FROM sector_fixes GROUP BY ticker) AS f ON f.ticker = p.ticker
