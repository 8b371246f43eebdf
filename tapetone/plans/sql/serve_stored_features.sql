WITH to_score AS MATERIALIZED {{refresh_features}}
SELECT ticker, date, day_close, num_articles, prediction, p_down, p_up, direction, confidence,
       date = max(date) OVER (PARTITION BY ticker) AS is_latest
FROM to_score JOIN {{forest_predictions}} USING (ticker, date)
