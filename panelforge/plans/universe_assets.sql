-- needs: sector_quota_select
-- The selection by asset.
SELECT * FROM sector_quota_select
