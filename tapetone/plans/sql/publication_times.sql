-- Each publication text of the stored news and of the corpus, on the UTC clock.
SELECT published_at,
       CASE WHEN published_at >= '0001' AND regexp_full_match(published_at,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN TRY_CAST(regexp_replace(published_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(TRY_CAST(ltrim(regexp_extract(published_at, '[+-]\d\d:\d\d$'), '+')
                                     || ':00' AS INTERVAL), INTERVAL 0 MINUTE)
       END AS published_utc
FROM (SELECT published_at FROM news_sentiment UNION SELECT published_at FROM news_articles)
