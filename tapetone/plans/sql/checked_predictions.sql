-- The past predictions whose outcome is known.
SELECT * FROM {{score_history}} JOIN {{next_day_labels}} USING (ticker, date)
WHERE prediction IS NOT NULL AND label IS NOT NULL
