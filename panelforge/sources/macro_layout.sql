-- Per download: non-blank lines (CR dropped), header positions and usability.
SELECT download_id, series_id, fetched_at, http_status, ls, len(ls) AS n_lines,
       CASE WHEN coalesce(list_position(header, 'DATE'), 0) > 0 THEN list_position(header, 'DATE') ELSE 1 END AS date_idx,
       CASE WHEN coalesce(list_position(header, 'DATE'), 0) > 1 THEN 1 ELSE 2 END AS value_idx,
       http_status = 200 AND len(ls) >= 2 AS usable
FROM (
    SELECT *, CASE WHEN len(ls) > 0 THEN list_transform(string_split(ls[1], ','), lambda h: upper(trim(h))) END AS header
    FROM (
        SELECT download_id, series_id, fetched_at, http_status,
               list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                           lambda l: trim(l) <> '') AS ls
        FROM macro_downloads
    ) AS split_lines
) AS with_header
