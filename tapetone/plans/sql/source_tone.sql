SELECT coalesce(source, '(unknown)') AS source,
       count(*) AS row_count,
       count(DISTINCT ticker) AS tickers,
       avg(sentiment_score) AS avg_sentiment,
       count(sentiment_score) AS num_articles,
       count(*) FILTER (sentiment_label = 'positive') / count(*) AS positive_ratio
FROM {{timed_news}}
GROUP BY 1
