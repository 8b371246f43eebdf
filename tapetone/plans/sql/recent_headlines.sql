SELECT ticker,
       CAST(row_number() OVER (
           PARTITION BY ticker ORDER BY published_utc DESC NULLS LAST, id DESC
       ) AS INTEGER) AS rank,
       id, published_utc, headline, sentiment_label, source
FROM {{timed_news}}
QUALIFY rank <= 10
