-- needs: macro_chosen
-- Data lines of the chosen bodies with their parsed date and value.
SELECT series_id, line_no,
       CAST(strptime(trim(f[date_idx]), '%Y-%m-%d') AS DATE) AS obs_date,
       CASE WHEN isnan(TRY_CAST(trim(f[value_idx]) AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(trim(f[value_idx]) AS DOUBLE) END AS value
FROM (
    SELECT series_id, date_idx, value_idx, i AS line_no, string_split(ls[i], ',') AS f
    FROM (SELECT *, unnest(range(2, n_lines + 1)) AS i FROM macro_chosen) AS numbered
) AS fields
