-- Every column of the two stored tables, with its rows and nulls.
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal,
       CASE WHEN column_name IN ('id', 'volume') THEN 'bigint'
            WHEN column_name IN ('open', 'high', 'low', 'close', 'sentiment_score') THEN 'double'
            ELSE 'string' END AS data_type,
       ordinal <= 3 AS required, row_count, row_count - filled AS null_count
FROM (
    SELECT 'stock_prices' AS table_name, count(*) AS row_count, unnest(range(1, 9)) AS ordinal,
           unnest(['id', 'ticker', 'timestamp', 'open', 'high', 'low', 'close', 'volume'])
               AS column_name,
           unnest([count(id), count(ticker), count("timestamp"), count(open), count(high),
                   count(low), count(close), count(volume)]) AS filled
    FROM stock_prices
    UNION ALL
    SELECT 'news_sentiment', count(*), unnest(range(1, 9)),
           unnest(['id', 'ticker', 'headline', 'source', 'published_at',
                   'sentiment_score', 'sentiment_label', 'fetched_at']),
           unnest([count(id), count(ticker), count(headline), count(source), count(published_at),
                   count(sentiment_score), count(sentiment_label), count(fetched_at)])
    FROM news_sentiment
)
