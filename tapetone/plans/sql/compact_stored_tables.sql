SELECT table_name, coalesce(CAST(date AS VARCHAR), 'undated') AS day,
       count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'stock_prices' AS table_name, id, ticker, date FROM {{timed_prices}}
    UNION ALL SELECT 'news_sentiment', id, ticker, date FROM {{timed_news}}
)
GROUP BY table_name, day
