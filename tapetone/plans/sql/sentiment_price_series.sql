SELECT ticker, date, avg_sentiment, day_close FROM {{feature_table}}
