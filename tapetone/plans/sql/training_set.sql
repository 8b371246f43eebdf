SELECT ticker, date, avg_sentiment, num_articles, positive_ratio,
       day_volume, daily_return, ma_7, ma_14, volatility_7, next_date, label
FROM {{feature_table}} JOIN {{next_day_labels}} USING (ticker, date)
WHERE num_articles > 0 AND daily_return + ma_7 + ma_14 + volatility_7 + label IS NOT NULL
