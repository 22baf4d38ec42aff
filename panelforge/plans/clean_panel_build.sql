-- needs: sector_override
-- The clean layer as first built.
SELECT * FROM sector_override
