SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY date, side ORDER BY abs(daily_return) DESC, ticker)
            AS INTEGER) AS rank,
       ticker, daily_return, day_close, avg_sentiment, num_articles
FROM {{feature_table}}
WHERE daily_return <> 0
QUALIFY rank <= 10
