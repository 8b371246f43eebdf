SELECT ticker, date,
       first(open ORDER BY bar_ts, id) FILTER (open IS NOT NULL) AS day_open,
       last(close ORDER BY bar_ts, id) FILTER (close IS NOT NULL) AS day_close,
       max(high) AS day_high,
       min(low) AS day_low,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS day_volume,
       (day_close - day_open) / nullif(day_open, 0) AS daily_return,
       count(*) AS bars
FROM {{timed_prices}}
WHERE date IS NOT NULL
GROUP BY ticker, date
