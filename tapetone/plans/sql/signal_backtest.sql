SELECT ticker, date,
       next_close / day_close AS growth,
       prediction = 1 AS held,
       product(if(held, growth, 1)) OVER so_far AS signal_value,
       product(growth) OVER so_far AS hold_value
FROM {{checked_predictions}}
WHERE day_close > 0 AND next_close > 0
WINDOW so_far AS (PARTITION BY ticker ORDER BY date)
