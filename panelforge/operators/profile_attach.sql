-- needs: history_in_window, profile_defaults
-- Seeded bars in the window with their ticker's usable profile attributes.
SELECT h.ticker, h.bar_ts, h.tz, h.adj_close, h.volume, p.sector, p.div_yield, p.aum
FROM history_in_window AS h
JOIN profile_defaults AS p ON p.ticker = h.ticker AND p.profile_ok
