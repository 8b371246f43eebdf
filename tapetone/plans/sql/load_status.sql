-- Each ticker's stored and added rows once both feeds are loaded.
SELECT ticker,
       count(*) FILTER (feed = 'prices') AS price_rows,
       count(*) FILTER (feed = 'news') AS news_rows,
       count(added) FILTER (feed = 'prices') AS added_prices,
       count(added) FILTER (feed = 'news') AS added_news,
       max(added) FILTER (feed = 'prices') AS last_added_bar,
       max(added) FILTER (feed = 'news') AS last_added_fetch
FROM (
    SELECT ticker, 'prices' AS feed, "timestamp" AS added FROM {{loaded_prices}}
    UNION ALL SELECT ticker, 'news', fetched_at FROM {{loaded_news}}
    UNION ALL SELECT ticker, 'prices', NULL FROM stock_prices
    UNION ALL SELECT ticker, 'news', NULL FROM news_sentiment
)
GROUP BY ticker
