-- Per stored table and ticker, the totals that a faithful copy must have too.
SELECT table_name, ticker, count(*) AS row_count, count(*) AS distinct_ids,
       count(number) AS value_count, max(number) AS max_value,
       CAST(sum(strlen(text)) AS BIGINT) AS text_bytes
FROM (
    SELECT 'stock_prices' AS table_name, ticker, close AS number, "timestamp" AS text
    FROM {{timed_prices}}
    UNION ALL SELECT 'news_sentiment', ticker, sentiment_score, headline FROM {{timed_news}}
)
GROUP BY table_name, ticker
