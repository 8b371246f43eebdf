WITH grown_prices AS MATERIALIZED (
    FROM stock_prices
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM stock_prices)
               + row_number() OVER (ORDER BY polled_at, poll_id) AS id, *
    FROM {{loaded_prices}}
    JOIN (SELECT poll_id, ticker, polled_at FROM {{last_bars}}) USING (poll_id, ticker)
), grown_news AS MATERIALIZED (
    FROM news_sentiment UNION ALL BY NAME FROM {{loaded_news}}
)
SELECT refreshed.* REPLACE (if(abs(avg_sentiment) <= 1e-12, 0, avg_sentiment) AS avg_sentiment),
       earlier.bars IS NULL AS is_new
FROM (
    WITH stock_prices AS (FROM grown_prices), news_sentiment AS (FROM grown_news)
    FROM {{feature_table}}
) AS refreshed
LEFT JOIN {{daily_prices}} AS earlier USING (ticker, date)
