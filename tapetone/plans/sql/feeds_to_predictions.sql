WITH to_score AS MATERIALIZED (
    SELECT ticker, date, day_close, avg_sentiment, num_articles, positive_ratio,
           day_volume, daily_return, ma_7, ma_14, volatility_7
    FROM {{refresh_features}}
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
SELECT * FROM to_score JOIN {{forest_predictions}} USING (ticker, date)
