WITH sampled AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS date, count(*) AS polls, sum(whole_volume) AS volume,
           first(open ORDER BY bar_ts, polled_at, poll_id) FILTER (open IS NOT NULL) AS first_open,
           last(close ORDER BY bar_ts, polled_at, poll_id) FILTER (close IS NOT NULL) AS last_close
    FROM (
        FROM {{cleaned_bars}}
        QUALIFY row_number() OVER (
            PARTITION BY poll_id, ticker ORDER BY bar_ts DESC, bar_no DESC
        ) = 1
    )
    WHERE whole_volume IS NOT NULL
    GROUP BY 1, 2
)
SELECT ticker, date, bars AS session_bars, coalesce(polls, 0) AS polls,
       coalesce(volume, 0) / nullif(day_volume, 0) AS volume_share,
       daily_return AS session_return,
       (last_close - first_open) / nullif(first_open, 0) AS sampled_return,
       sign(sampled_return) = sign(daily_return) AS same_direction
FROM {{session_prices}} LEFT JOIN sampled USING (ticker, date)
