-- The seed list as typed.
SELECT ticker FROM watchlist
