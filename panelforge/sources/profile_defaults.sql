-- Sector, dividend yield and size from each ticker's latest profile, with provider defaults.
SELECT ticker, ok AS profile_ok,
       CASE WHEN NOT ok THEN NULL
            WHEN json_exists(payload, '$.sector') THEN json_extract_string(payload, '$.sector')
            ELSE 'Unknown' END AS sector,
       CASE WHEN NOT ok THEN NULL
            WHEN json_exists(payload, '$.dividendYield') THEN
                 CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.dividendYield') AS DOUBLE)) THEN NULL
                      ELSE TRY_CAST(json_extract_string(payload, '$.dividendYield') AS DOUBLE) END
            ELSE 0.0 END AS div_yield,
       CASE WHEN NOT ok THEN NULL
            WHEN json_exists(payload, '$.totalAssets') THEN
                 CAST(trunc(TRY_CAST(json_extract_string(payload, '$.totalAssets') AS DECIMAL(38, 10))) AS BIGINT)
            WHEN json_exists(payload, '$.marketCap') THEN
                 CAST(trunc(TRY_CAST(json_extract_string(payload, '$.marketCap') AS DECIMAL(38, 10))) AS BIGINT)
            ELSE CAST(0 AS BIGINT) END AS aum
FROM (
    SELECT ticker, ok, CASE WHEN ok THEN raw END AS payload FROM (
    SELECT ticker, payload AS raw,
           CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
    FROM (
        SELECT ticker, payload,
               row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, run_id DESC) AS rn
        FROM asset_profiles
    ) AS ranked
    WHERE rn = 1
    ) AS checked
) AS latest
