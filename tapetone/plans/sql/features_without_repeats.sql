WITH raw AS (
    SELECT ticker, date, day_volume AS raw_volume, num_articles AS raw_articles
    FROM {{feature_table}}
), kept_prices AS (
    SELECT * FROM stock_prices QUALIFY id = max(id) OVER (PARTITION BY ticker, "timestamp")
), kept_news AS (
    SELECT * FROM news_sentiment
    QUALIFY id = max(id) OVER (PARTITION BY ticker, headline, source, published_at)
)
SELECT *
FROM (
    WITH stock_prices AS (FROM kept_prices), news_sentiment AS (FROM kept_news)
    SELECT * FROM {{feature_table}}
) JOIN raw USING (ticker, date)
