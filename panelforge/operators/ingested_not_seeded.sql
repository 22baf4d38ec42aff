-- Landed tickers missing from the seed list.
SELECT ticker FROM price_bars EXCEPT SELECT ticker FROM watchlist
