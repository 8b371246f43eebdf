WITH priced AS MATERIALIZED {{daily_prices}}
SELECT *, (
    SELECT min(priced.date) FROM priced
    WHERE priced.ticker = news.ticker AND priced.date > news.date
) AS next_price_date
FROM (FROM {{daily_sentiment}} ANTI JOIN priced USING (ticker, date)) AS news
