-- needs: macro_left_join
-- Macro columns carried forward within each ticker.
SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum,
       last_value(us_inflation_exp IGNORE NULLS) OVER w AS us_inflation_exp,
       last_value(uk_cpi IGNORE NULLS) OVER w AS uk_cpi
FROM macro_left_join
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
