WITH steps AS MATERIALIZED {{next_day_labels}}
SELECT ticker, steps.date AS date_before, next_date AS date_after,
       CAST(count(*) AS INTEGER) AS missing_days
FROM steps
JOIN (SELECT DISTINCT date FROM steps) AS market
  ON market.date > steps.date AND market.date < next_date
GROUP BY ALL
