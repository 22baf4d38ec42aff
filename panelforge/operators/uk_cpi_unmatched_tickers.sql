-- needs: macro_left_join
-- Tickers none of whose rows met a UK index value on its exact date.
SELECT ticker FROM macro_left_join GROUP BY ticker HAVING count(uk_cpi) = 0
