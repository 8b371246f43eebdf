SELECT ticker,
       CAST(row_number() OVER (
           PARTITION BY ticker ORDER BY published_utc DESC NULLS LAST, article_id DESC
       ) AS INTEGER) AS rank,
       article_id, title, news_articles.source.name AS source, published_at
FROM {{ticker_mentions}}
JOIN news_articles USING (article_id)
LEFT JOIN {{publication_times}} USING (published_at)
QUALIFY rank <= 10
