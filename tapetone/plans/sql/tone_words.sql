SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, token) AS INTEGER)
           AS rank,
       token, valence, count(*) AS occurrences, count(DISTINCT id) AS headline_rows
FROM {{headline_words}}
WHERE kind = 'tone'
GROUP BY ticker, token, valence
QUALIFY rank <= 10
