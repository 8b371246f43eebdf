SELECT direction,
       CAST(least(floor(confidence * 20) * 5, 95) AS INTEGER) AS band,
       count(*) AS days,
       avg(confidence) AS mean_confidence,
       count(*) FILTER (prediction = label) / count(*) AS hit_rate
FROM {{checked_predictions}}
GROUP BY direction, band
