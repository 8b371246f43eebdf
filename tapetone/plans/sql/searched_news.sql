-- The rows that a search of the corpus stores.
WITH titled AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY ticker, rank) AS id, title AS headline, *
    FROM {{news_search}}
    WHERE title <> ''
)
SELECT article_id, ticker, headline, source, published_at,
       score AS sentiment_score, label AS sentiment_label
FROM titled JOIN (WITH news_sentiment AS (FROM titled) FROM {{headline_sentiment}}) USING (id)
