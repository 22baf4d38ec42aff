-- needs: sector_override
-- Segment of each distinct clean (ticker, sector).
SELECT ticker, sector,
       CASE WHEN sector = 'ETF' THEN 'ETF' WHEN ends_with(lower(ticker), '.l') THEN 'UK' ELSE 'US' END AS segment
FROM (SELECT DISTINCT ticker, sector FROM sector_override) AS pairs
