-- needs: macro_layout, macro_chosen, macro_lines
-- Per series: downloads, usable ones, the chosen one and its completeness.
SELECT c.series_id, c.n_downloads, c.n_usable,
       ch.download_id AS chosen_download_id, ch.fetched_at AS chosen_fetched_at,
       CAST(coalesce(o.n_obs, 0) AS BIGINT) AS n_obs, CAST(coalesce(o.n_missing, 0) AS BIGINT) AS n_missing,
       c.n_usable > 0 AS ok
FROM (SELECT series_id, count(*) AS n_downloads, count(*) FILTER (WHERE usable) AS n_usable
      FROM macro_layout GROUP BY series_id) AS c
LEFT JOIN macro_chosen AS ch ON ch.series_id = c.series_id
LEFT JOIN (SELECT series_id, count(*) AS n_obs, count(*) FILTER (WHERE value IS NULL) AS n_missing
           FROM macro_lines GROUP BY series_id) AS o ON o.series_id = c.series_id
