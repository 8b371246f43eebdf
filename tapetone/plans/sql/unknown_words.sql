SELECT token, count(*) AS occurrences, CAST(sum(count(*)) OVER () AS BIGINT) AS total_unknown
FROM {{headline_words}}
WHERE kind IS NULL
GROUP BY token
QUALIFY occurrences >= 0.0015 * total_unknown
