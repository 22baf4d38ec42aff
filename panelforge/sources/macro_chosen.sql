-- needs: macro_layout
-- The latest usable download of each series.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, download_id DESC) AS pick
    FROM macro_layout WHERE usable
) AS ranked
WHERE pick = 1
