SELECT ticker,
       count(*) AS days,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_up,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_up,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_down,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_down,
       (true_up + true_down) / days AS accuracy,
       avg(label) AS up_rate,
       avg((p_up - label) ** 2) AS brier
FROM {{checked_predictions}}
GROUP BY ticker
