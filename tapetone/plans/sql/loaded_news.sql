-- The rows that a load of the news feed stores.
WITH titled AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY response_id, article_no) AS id, title AS headline, *
    FROM {{flatten_articles}} SEMI JOIN {{watched_tickers}} USING (ticker)
    WHERE title <> ''
)
SELECT response_id, article_no, ticker, headline, source, published_at,
       score AS sentiment_score, label AS sentiment_label, fetched_at
FROM titled JOIN (WITH news_sentiment AS (FROM titled) FROM {{headline_sentiment}}) USING (id)
