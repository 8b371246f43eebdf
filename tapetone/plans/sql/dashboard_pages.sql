SELECT ticker, coalesce(rank, 0) AS rank, published_utc, headline, sentiment_label, source,
       date, close_text, return_text, sentiment_text, articles_text, direction, confidence_text,
       chart_days
FROM {{dashboard_snapshot}}
JOIN {{watched_tickers}} USING (ticker)
JOIN (SELECT ticker, count(*) AS chart_days FROM {{daily_prices}} GROUP BY ticker) USING (ticker)
LEFT JOIN {{recent_headlines}} USING (ticker)
