-- Landed profiles parsed into key-value maps, with a validity flag.
SELECT ticker, run_id, fetched_at, valid,
       map_from_entries(list_transform(json_keys(good),
            lambda k: {'key': k, 'value': json_extract_string(good, '$."' || k || '"')})) AS attrs
FROM (
    SELECT *, CASE WHEN valid THEN payload END AS good
    FROM (
        SELECT ticker, run_id, fetched_at, payload,
               CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
        FROM asset_profiles
    ) AS checked
) AS parsed
