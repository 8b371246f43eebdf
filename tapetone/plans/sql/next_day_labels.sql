SELECT ticker, date, day_close,
       lead(date) OVER days AS next_date,
       lead(day_close) OVER days AS next_close,
       CAST(next_close > day_close AS INTEGER) AS label
FROM {{daily_prices}}
WINDOW days AS (PARTITION BY ticker ORDER BY date)
