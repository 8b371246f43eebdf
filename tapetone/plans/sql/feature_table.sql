SELECT ticker, date, day_open, day_close, day_high, day_low, day_volume, daily_return,
       CASE WHEN count(day_close) OVER last_7 = 7 THEN avg(day_close) OVER last_7 END AS ma_7,
       CASE WHEN count(day_close) OVER last_14 = 14 THEN avg(day_close) OVER last_14 END AS ma_14,
       CASE WHEN count(daily_return) OVER last_7 = 7
            THEN stddev_samp(daily_return) OVER last_7 END AS volatility_7,
       coalesce(avg_sentiment, 0) AS avg_sentiment,
       coalesce(num_articles, 0) AS num_articles,
       coalesce(positive_ratio, 0) AS positive_ratio
FROM {{daily_prices}} LEFT JOIN {{daily_sentiment}} USING (ticker, date)
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
       last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
