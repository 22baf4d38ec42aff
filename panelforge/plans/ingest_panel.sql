-- needs: drop_missing_macro
-- The raw daily panel: filled, rows without an inflation expectation dropped.
SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum, us_inflation_exp, uk_cpi
FROM drop_missing_macro
