SELECT coalesce(sentiment_label, 'none') AS old_label,
       label AS new_label,
       count(*) AS row_count,
       count(*) - count(sentiment_score) AS unscored_before,
       avg(abs(score - sentiment_score)) AS mean_change
FROM {{timed_news}} JOIN {{headline_sentiment}} USING (id)
GROUP BY old_label, new_label
