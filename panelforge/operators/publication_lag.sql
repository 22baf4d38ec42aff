-- needs: macro_series_scan
-- The UK price index shifted one observation in date order; other series unchanged.
SELECT series_id, obs_date,
       CASE WHEN series_id = 'UKCPIM' THEN lag(value, 1) OVER (PARTITION BY series_id ORDER BY obs_date)
            ELSE value END AS value
FROM macro_series_scan
