SELECT date_trunc('hour', TRY_CAST(fetched_at AS TIMESTAMP)) AS hour_start,
       count(*) AS responses,
       count(reason) AS rejected,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (reason IS NULL AND len(articles) = 0) AS empty_pages,
       count(*) FILTER (len(articles) >= 10) AS full_pages
FROM {{parsed_responses}}
WHERE regexp_full_match(fetched_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
  AND fetched_at >= '0001' AND hour_start IS NOT NULL
GROUP BY hour_start
