-- needs: sector_override, sector_quota_select
-- Full clean history of the selected tickers, with market and rank.
SELECT o.*, u.market, u.sector_rank
FROM sector_override AS o JOIN sector_quota_select AS u ON u.ticker = o.ticker
