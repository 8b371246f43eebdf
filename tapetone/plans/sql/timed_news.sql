-- Stored news with NaN as null, and its times where their texts are readable.
SELECT id, ticker, headline, source, published_at, sentiment_label, published_utc,
       if(isnan(sentiment_score), NULL, sentiment_score) AS sentiment_score,
       CAST(published_utc AS DATE) AS date,
       CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
             AND fetched_at >= '0001'
            THEN TRY_CAST(fetched_at AS TIMESTAMP) END AS fetched_utc
FROM news_sentiment LEFT JOIN {{publication_times}} USING (published_at)
