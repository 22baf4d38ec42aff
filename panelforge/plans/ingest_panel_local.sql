-- needs: profile_attach, macro_align
-- The raw panel with exchange-local trade dates: exact-date join, both fills, drop.
SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum, us_inflation_exp, uk_cpi
FROM (
    SELECT trade_date, ticker, sector, adj_close, volume, div_yield, aum,
           coalesce(us_ff, first_value(us_ff IGNORE NULLS) OVER wall) AS us_inflation_exp,
           coalesce(uk_ff, first_value(uk_ff IGNORE NULLS) OVER wall) AS uk_cpi
    FROM (
        SELECT a.trade_date, a.ticker, a.sector, a.adj_close, a.volume, a.div_yield, a.aum,
               last_value(m.us_inflation_exp IGNORE NULLS) OVER wto AS us_ff,
               last_value(m.uk_cpi IGNORE NULLS) OVER wto AS uk_ff
        FROM (SELECT *, CAST(bar_ts AS DATE) AS trade_date FROM profile_attach) AS a
        LEFT JOIN macro_align AS m ON m.obs_date = a.trade_date
        WINDOW wto AS (PARTITION BY a.ticker ORDER BY a.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) AS ff
    WINDOW wall AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) AS filled
WHERE us_inflation_exp IS NOT NULL
