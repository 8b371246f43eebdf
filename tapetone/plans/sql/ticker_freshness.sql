WITH prices AS (SELECT ticker, max(date) AS last_price_date FROM {{timed_prices}} GROUP BY ticker),
     news AS (SELECT ticker, max(date) AS last_news_date FROM {{timed_news}} GROUP BY ticker)
SELECT ticker, last_price_date, last_news_date,
       CAST((SELECT max(last_price_date) FROM prices) - last_price_date AS INTEGER)
           AS price_days_behind,
       CAST((SELECT max(last_news_date) FROM news) - last_news_date AS INTEGER) AS news_days_behind
FROM {{watched_tickers}} LEFT JOIN prices USING (ticker) LEFT JOIN news USING (ticker)
