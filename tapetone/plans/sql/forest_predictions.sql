-- The saved forest applied to the rows of `to_score`, which the caller defines.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(left_child, 1) - 1 AS node,
           unnest(left_child) AS left_node, unnest(right_child) AS right_node,
           unnest(split_feature) AS feature, unnest(threshold) AS up_to, unnest(up_share) AS share
    FROM forest_trees
), complete AS MATERIALIZED (
    FROM to_score WHERE day_volume + daily_return + ma_7 + ma_14 + volatility_7 IS NOT NULL
), walk AS (
    SELECT ticker, date, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node
    FROM complete
    UNION ALL
    SELECT ticker, date, tree_id,
           if(CASE feature
                  WHEN 'avg_sentiment' THEN avg_sentiment WHEN 'num_articles' THEN num_articles
                  WHEN 'positive_ratio' THEN positive_ratio WHEN 'day_volume' THEN day_volume
                  WHEN 'daily_return' THEN daily_return WHEN 'ma_7' THEN ma_7
                  WHEN 'ma_14' THEN ma_14 WHEN 'volatility_7' THEN volatility_7
                  WHEN 'ticker_' || ticker THEN 1 ELSE 0
              END <= up_to, left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN complete USING (ticker, date)
    WHERE left_node >= 0
), votes AS (
    SELECT ticker, date, avg(share) AS p_up
    FROM walk JOIN nodes USING (tree_id, node)
    WHERE left_node < 0
    GROUP BY ticker, date
)
SELECT ticker, date, CAST(p_up > 0.5 AS INTEGER) AS prediction, 1 - p_up AS p_down, p_up,
       CASE prediction WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END AS direction,
       if(prediction = 1, p_up, p_down) AS confidence
FROM to_score LEFT JOIN votes USING (ticker, date)
