WITH days AS (
    SELECT *, lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return
    FROM {{feature_table}}
), moves AS (
    SELECT *, unnest([0, 1]) AS days_ahead, unnest([daily_return, next_return]) AS move FROM days
), paired AS (
    SELECT ticker, days_ahead, if(num_articles > 0, move, NULL) AS y,
           if(y IS NOT NULL, avg_sentiment, NULL) AS x
    FROM moves
)
SELECT ticker, days_ahead, count(x) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ticker, days_ahead
