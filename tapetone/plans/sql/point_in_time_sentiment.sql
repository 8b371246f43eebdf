SELECT ticker, date,
       coalesce(avg(sentiment_score) FILTER (timely), 0) AS avg_sentiment,
       count(sentiment_score) FILTER (timely) AS num_articles,
       count(*) FILTER (timely AND sentiment_label = 'positive')
           / greatest(count(*) FILTER (timely), 1) AS positive_ratio,
       coalesce(avg(sentiment_score), 0) AS final_sentiment,
       count(sentiment_score) AS final_articles,
       count(*) FILTER (timely IS NOT TRUE) AS late_rows
FROM (SELECT *, CAST(fetched_utc AS DATE) <= date AS timely FROM {{timed_news}})
WHERE date IS NOT NULL
GROUP BY ticker, date
