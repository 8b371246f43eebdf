SELECT * FROM (
    SELECT 'stock_prices' AS table_name, id,
           unnest([
               if(date IS NULL, 'bad_time', NULL),
               if(open + high + low + close + volume IS NULL, 'missing_value', NULL),
               if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'nonpositive_price', NULL),
               if(high < low, 'high_below_low', NULL),
               if(volume < 0, 'negative_volume', NULL)
           ]) AS rule,
           ticker
    FROM {{timed_prices}}
    UNION ALL
    SELECT 'news_sentiment', id,
           unnest([
               if(date IS NULL, 'bad_time', NULL),
               if(sentiment_score IS NULL, 'unscored', NULL),
               if(sentiment_score IS NOT NULL AND sentiment_label IS DISTINCT FROM
                      CASE WHEN sentiment_score >= 0.05 THEN 'positive'
                           WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END,
                  'wrong_label', NULL)
           ]),
           ticker
    FROM {{timed_news}}
)
WHERE rule IS NOT NULL
