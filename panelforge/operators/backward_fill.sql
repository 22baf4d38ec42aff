-- needs: forward_fill
-- Leading macro gaps filled from each ticker's first known value.
SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum,
       coalesce(us_inflation_exp, first_value(us_inflation_exp IGNORE NULLS) OVER w) AS us_inflation_exp,
       coalesce(uk_cpi, first_value(uk_cpi IGNORE NULLS) OVER w) AS uk_cpi
FROM forward_fill
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
