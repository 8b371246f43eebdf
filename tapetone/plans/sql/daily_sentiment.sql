SELECT ticker, date,
       avg(sentiment_score) AS avg_sentiment,
       count(sentiment_score) AS num_articles,
       count(*) FILTER (sentiment_label = 'positive') / count(*) AS positive_ratio
FROM {{timed_news}}
WHERE date IS NOT NULL
GROUP BY ticker, date
