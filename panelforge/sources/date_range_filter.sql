-- needs: bars_latest_version
-- Current bars inside the history window [2016-01-01, run date).
SELECT * FROM bars_latest_version
WHERE bar_ts >= TIMESTAMP '2016-01-01 00:00:00' AND bar_ts < CAST(current_date AS TIMESTAMP)
