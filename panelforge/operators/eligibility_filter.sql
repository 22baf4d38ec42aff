-- needs: stats_join_back
-- Clean daily rows passing the screen on the row's own size.
SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum, us_inflation_exp, uk_cpi
FROM stats_join_back
WHERE (sector = 'ETF' AND n_days >= 2300)
   OR (NOT ends_with(lower(ticker), '.l') AND sector IS NOT NULL AND sector <> 'ETF'
       AND aum >= 15000000000 AND avg_volume >= 250000 AND n_days >= 2300)
   OR (ends_with(lower(ticker), '.l') AND aum >= 3500000000 AND avg_volume >= 250000 AND n_days >= 2300)
