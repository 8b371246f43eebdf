SELECT date,
       count(*) AS tickers,
       count(*) FILTER (daily_return > 0) AS gainers,
       count(*) FILTER (daily_return < 0) AS losers,
       CAST(sum(day_volume) AS BIGINT) AS total_volume,
       count(*) FILTER (num_articles > 0) AS tickers_with_news,
       CAST(sum(num_articles) AS BIGINT) AS total_articles,
       sum(avg_sentiment * num_articles) / greatest(total_articles, 1) AS market_sentiment
FROM {{feature_table}}
GROUP BY date
