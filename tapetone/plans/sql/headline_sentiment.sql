WITH marks AS (
    SELECT id, regexp_matches(headline, '\p{Ll}') AS mixed_case,
           0.292::DOUBLE * least(len(string_split(headline, '!')) - 1, 4)
           + CASE len(string_split(headline, '?')) - 1
                 WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 0.36 WHEN 3 THEN 0.54 ELSE 0.96
             END AS emphasis
    FROM news_sentiment
), effects AS (
    SELECT *, if(kind = 'booster', valence, 0) AS step, if(kind = 'negator', -0.74, 1) AS factor
    FROM {{headline_words}}
), context AS (
    SELECT id, place, word, kind, valence,
           min(place) FILTER (token = 'but') OVER (PARTITION BY id) AS but_place,
           lag(step, 1, 0) OVER text AS step_1, lag(factor, 1, 1) OVER text AS factor_1,
           lag(step, 2, 0) OVER text AS step_2, lag(factor, 2, 1) OVER text AS factor_2,
           lag(step, 3, 0) OVER text AS step_3, lag(factor, 3, 1) OVER text AS factor_3
    FROM effects
    WINDOW text AS (PARTITION BY id ORDER BY place)
), tones AS (
    SELECT id,
           valence + if(valence < 0, -1, 1)
               * if(mixed_case AND word = upper(word) AND word <> lower(word), 0.733, 0) AS value_0,
           (value_0 + if(value_0 < 0, -1, 1) * step_1) * factor_1 AS value_1,
           (value_1 + if(value_1 < 0, -1, 1) * step_2 * 0.95) * factor_2 AS value_2,
           (value_2 + if(value_2 < 0, -1, 1) * step_3 * 0.9) * factor_3 AS value_3,
           CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS weight
    FROM context JOIN marks USING (id)
    WHERE kind = 'tone'
), totals AS (
    SELECT id, if(abs(total) > 1e-9, total + sign(total) * emphasis, 0) AS s
    FROM marks
    LEFT JOIN (SELECT id, sum(value_3 * weight) AS total FROM tones GROUP BY id) USING (id)
)
SELECT id, round(s / sqrt(s * s + 15), 4) AS score,
       CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS label
FROM totals
