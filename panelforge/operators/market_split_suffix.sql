-- needs: ingest_panel
-- Distinct tickers ending in '.L' in any case, and the rest.
SELECT n_uk, n_all - n_uk AS n_other FROM (
    SELECT count(DISTINCT ticker) FILTER (WHERE ends_with(lower(ticker), '.l')) AS n_uk,
           count(DISTINCT ticker) AS n_all
    FROM ingest_panel
) AS counts
