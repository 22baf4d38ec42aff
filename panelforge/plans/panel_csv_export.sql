-- needs: ingest_panel
-- The exported panel read back.
SELECT * FROM ingest_panel
