WITH unseen AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT ticker, title AS headline, news_articles.source.name AS source, published_at
        FROM {{ticker_mentions}} JOIN news_articles USING (article_id)
        WHERE title <> ''
        EXCEPT
        SELECT ticker, headline, source, published_at FROM news_sentiment
    )
), grown_news AS MATERIALIZED (
    FROM news_sentiment
    UNION ALL BY NAME
    SELECT unseen.*, score AS sentiment_score, label AS sentiment_label
    FROM unseen JOIN (WITH news_sentiment AS (FROM unseen) FROM {{headline_sentiment}}) USING (id)
)
SELECT ticker, date,
       if(abs(grown.avg_sentiment) <= 1e-9, 0, grown.avg_sentiment) AS avg_sentiment,
       grown.num_articles, grown.positive_ratio,
       grown.num_articles - earlier.num_articles AS added_articles,
       trainable.label IS NOT NULL AND was_trainable.label IS NULL AS newly_trainable
FROM (WITH news_sentiment AS (FROM grown_news) FROM {{feature_table}}) AS grown
JOIN {{feature_table}} AS earlier USING (ticker, date)
LEFT JOIN (WITH news_sentiment AS (FROM grown_news) FROM {{training_set}}) AS trainable
    USING (ticker, date)
LEFT JOIN {{training_set}} AS was_trainable USING (ticker, date)
