-- Seed values listed more than once or padded with a space or tab.
SELECT ticker, n_listed, padded FROM (
    SELECT ticker, count(*) AS n_listed,
           coalesce(regexp_matches(ticker, '^[ \t]|[ \t]$'), false) AS padded
    FROM watchlist GROUP BY ticker
) AS counted
WHERE n_listed > 1 OR padded
