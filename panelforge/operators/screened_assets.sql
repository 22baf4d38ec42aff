-- needs: eligibility_filter
-- One row per screened (ticker, sector) with its largest eligible size, segment and market.
SELECT ticker, sector,
       CASE WHEN sector = 'ETF' THEN 'ETF' WHEN ends_with(lower(ticker), '.l') THEN 'UK' ELSE 'US' END AS segment,
       CASE WHEN ends_with(lower(ticker), '.l') THEN 'UK' ELSE 'US' END AS market,
       max(aum) AS aum
FROM eligibility_filter GROUP BY ticker, sector
