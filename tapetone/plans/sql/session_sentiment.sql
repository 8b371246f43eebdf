WITH sessions AS (
    SELECT ticker, date, date + INTERVAL 16 HOUR AS closes_at FROM {{daily_prices}}
), news AS (
    SELECT ticker, sentiment_score,
           timezone('America/New_York', timezone('UTC', published_utc)) AS published_local
    FROM {{timed_news}}
), assigned AS (
    SELECT news.*, sessions.date
    FROM news ASOF JOIN sessions ON sessions.ticker = news.ticker AND published_local < closes_at
)
SELECT ticker, date,
       coalesce(avg(sentiment_score), 0) AS avg_sentiment,
       count(sentiment_score) AS num_articles,
       count(sentiment_score) FILTER (published_local < date) AS carried_articles
FROM sessions LEFT JOIN assigned USING (ticker, date)
GROUP BY ticker, date
