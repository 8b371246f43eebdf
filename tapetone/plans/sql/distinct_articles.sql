SELECT DISTINCT ticker, title AS headline, source, published_at
FROM {{flatten_articles}}
WHERE title <> ''
