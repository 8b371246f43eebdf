-- Each response once, with the reason to refuse it or else its articles as a list.
SELECT response_id, ticker, status, fetched_at,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status >= 400 THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body' END AS reason,
       CASE WHEN reason IS NULL THEN json_extract(document, '$.articles[*]') ELSE [] END AS articles
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM news_responses)
