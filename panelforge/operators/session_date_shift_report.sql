-- needs: history_in_window
-- Per seeded ticker: sessions whose UTC date differs from the exchange-local date.
SELECT ticker, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', timezone(tz, bar_ts)) AS DATE) <> CAST(bar_ts AS DATE)) AS n_shifted
FROM history_in_window
GROUP BY ticker
