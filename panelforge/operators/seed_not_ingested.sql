-- needs: ingest_panel
-- Seed values with no raw-panel row.
SELECT ticker FROM watchlist EXCEPT SELECT ticker FROM ingest_panel
