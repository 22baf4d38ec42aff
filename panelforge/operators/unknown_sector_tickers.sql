-- needs: ingest_panel
-- Raw-panel tickers with sector exactly 'Unknown'.
SELECT DISTINCT ticker FROM ingest_panel WHERE sector = 'Unknown'
