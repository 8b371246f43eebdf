SELECT ticker,
       count(response_id) AS responses,
       count(reason) AS rejected,
       CAST(coalesce(sum(len(articles)), 0) AS BIGINT) AS received,
       CAST(coalesce(sum(titled), 0) AS BIGINT) AS stored
FROM {{watched_tickers}}
LEFT JOIN {{parsed_responses}} USING (ticker)
LEFT JOIN (
    SELECT response_id, count(*) AS titled FROM {{flatten_articles}} WHERE title <> '' GROUP BY 1
) USING (response_id)
GROUP BY ticker
