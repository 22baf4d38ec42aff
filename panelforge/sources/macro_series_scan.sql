-- needs: macro_lines
-- One observation per series and date; a repeated date keeps its last line.
SELECT series_id, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY line_no DESC) AS rn
    FROM macro_lines
) AS ranked
WHERE rn = 1
