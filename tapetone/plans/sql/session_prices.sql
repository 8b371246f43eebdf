SELECT ticker, CAST(bar_ts AS DATE) AS date,
       first(open ORDER BY bar_ts) FILTER (open IS NOT NULL) AS day_open,
       last(close ORDER BY bar_ts) FILTER (close IS NOT NULL) AS day_close,
       max(high) AS day_high,
       min(low) AS day_low,
       CAST(coalesce(sum(whole_volume), 0) AS BIGINT) AS day_volume,
       (day_close - day_open) / nullif(day_open, 0) AS daily_return,
       count(*) AS bars
FROM (
    SELECT * FROM {{cleaned_bars}}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_ts ORDER BY polled_at DESC, poll_id DESC, bar_no DESC
    ) = 1
)
GROUP BY 1, 2
