-- needs: eligibility_filter
-- Screened rows numbered within (sector, market) by size; ticker and date break ties.
SELECT *, CAST(row_number() OVER (PARTITION BY sector, ends_with(lower(ticker), '.l')
                                  ORDER BY aum DESC NULLS LAST, ticker, trade_date) AS INTEGER) AS sector_rank
FROM eligibility_filter
