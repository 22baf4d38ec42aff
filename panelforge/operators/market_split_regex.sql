-- needs: ingest_panel
-- Distinct tickers matching the console pattern '.L' anywhere, and the rest.
SELECT n_uk, n_all - n_uk AS n_other FROM (
    SELECT count(DISTINCT ticker) FILTER (WHERE regexp_matches(ticker, '.L')) AS n_uk,
           count(DISTINCT ticker) AS n_all
    FROM ingest_panel
) AS counts
