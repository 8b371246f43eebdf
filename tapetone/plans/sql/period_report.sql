SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start,
       count(bars) AS trading_days,
       arg_min(day_open, date) AS period_open,
       arg_max(day_close, date) AS period_close,
       max(day_high) AS period_high,
       min(day_low) AS period_low,
       CAST(coalesce(sum(day_volume), 0) AS BIGINT) AS period_volume,
       (period_close - period_open) / nullif(period_open, 0) AS period_return,
       CAST(coalesce(sum(scored), 0) AS BIGINT) AS num_articles,
       if(abs(sum(total) / sum(scored)) <= 1e-9, 0, sum(total) / sum(scored)) AS avg_sentiment,
       count(prediction = label) AS judged_days,
       count(*) FILTER (prediction = label) AS correct_days
FROM {{daily_prices}}
JOIN (SELECT ticker, date, prediction FROM {{score_history}}) USING (ticker, date)
JOIN (SELECT ticker, date, label FROM {{next_day_labels}}) USING (ticker, date)
FULL JOIN (
    SELECT ticker, date, num_articles AS scored, avg_sentiment * num_articles AS total
    FROM {{daily_sentiment}}
) USING (ticker, date),
(VALUES ('week'), ('month')) AS periods(period)
GROUP BY ticker, period, period_start
