-- needs: ticker_metrics
-- Per clean (ticker, sector): screen inputs, segment and verdict on the largest size.
SELECT ticker, sector,
       CASE WHEN sector = 'ETF' THEN 'ETF' WHEN ends_with(lower(ticker), '.l') THEN 'UK' ELSE 'US' END AS segment,
       max_aum, avg_volume, n_days,
       coalesce(
           (sector = 'ETF' AND n_days >= 2300)
           OR (NOT ends_with(lower(ticker), '.l') AND sector IS NOT NULL AND sector <> 'ETF'
               AND max_aum >= 15000000000 AND avg_volume >= 250000 AND n_days >= 2300)
           OR (ends_with(lower(ticker), '.l') AND max_aum >= 3500000000 AND avg_volume >= 250000 AND n_days >= 2300),
           false) AS passes
FROM ticker_metrics
