-- needs: publication_lag
-- One row per date of either series: inflation expectation and lagged UK index.
SELECT obs_date,
       max(value) FILTER (WHERE series_id = 'BEI10Y') AS us_inflation_exp,
       max(value) FILTER (WHERE series_id = 'UKCPIM') AS uk_cpi
FROM publication_lag
WHERE series_id IN ('BEI10Y', 'UKCPIM')
GROUP BY obs_date
