-- needs: profile_attach, macro_align
-- Panel rows (UTC trade date) with macro values on the exact date.
SELECT a.trade_date, a.ticker, a.sector, a.adj_close, a.volume, a.div_yield, a.aum,
       m.us_inflation_exp, m.uk_cpi
FROM (SELECT *, CAST(timezone('UTC', timezone(tz, bar_ts)) AS DATE) AS trade_date FROM profile_attach) AS a
LEFT JOIN macro_align AS m ON m.obs_date = a.trade_date
