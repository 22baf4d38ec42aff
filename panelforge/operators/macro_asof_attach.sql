-- needs: macro_left_join, macro_align
-- Each panel row with, per column, the latest non-NULL macro value dated on or before it.
SELECT j.trade_date, j.ticker, j.sector, j.adj_close, j.volume, j.div_yield, j.aum,
       a.us_inflation_exp, b.uk_cpi
FROM macro_left_join AS j
ASOF LEFT JOIN (SELECT obs_date, us_inflation_exp FROM macro_align WHERE us_inflation_exp IS NOT NULL) AS a
    ON j.trade_date >= a.obs_date
ASOF LEFT JOIN (SELECT obs_date, uk_cpi FROM macro_align WHERE uk_cpi IS NOT NULL) AS b
    ON j.trade_date >= b.obs_date
