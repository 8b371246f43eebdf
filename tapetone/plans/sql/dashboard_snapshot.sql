SELECT ticker, date,
       printf('$%.2f', day_close) AS close_text,
       printf('%.2f%%', daily_return * 100) AS return_text,
       printf('%.3f', avg_sentiment) AS sentiment_text,
       CAST(num_articles AS VARCHAR) AS articles_text,
       direction,
       printf('%.1f%%', confidence * 100) AS confidence_text,
       coalesce(newest, []) AS headlines
FROM {{latest_features}}
JOIN {{predict_next_day}} USING (ticker, date)
LEFT JOIN (
    SELECT ticker, list(headline ORDER BY rank) AS newest FROM {{recent_headlines}} GROUP BY ticker
) USING (ticker)
