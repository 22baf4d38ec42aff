-- needs: ingest_panel
-- Rows and distinct tickers of the raw panel.
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers FROM ingest_panel
