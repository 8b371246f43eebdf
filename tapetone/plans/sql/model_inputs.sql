SELECT ticker, date,
       list_transform(names, lambda name: CAST(CASE name
           WHEN 'avg_sentiment' THEN avg_sentiment WHEN 'num_articles' THEN num_articles
           WHEN 'positive_ratio' THEN positive_ratio WHEN 'day_volume' THEN day_volume
           WHEN 'daily_return' THEN daily_return WHEN 'ma_7' THEN ma_7
           WHEN 'ma_14' THEN ma_14 WHEN 'volatility_7' THEN volatility_7
           WHEN 'ticker_' || ticker THEN 1 ELSE 0
       END AS DOUBLE)) AS inputs,
       list_contains(names, 'ticker_' || ticker) AS known_ticker,
       day_volume + daily_return + ma_7 + ma_14 + volatility_7 IS NOT NULL AS complete
FROM (
    SELECT *, (SELECT list(feature_name ORDER BY slot, feature_name) FROM model_columns) AS names
    FROM {{feature_table}}
)
