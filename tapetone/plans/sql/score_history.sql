WITH to_score AS MATERIALIZED {{feature_table}}
SELECT * FROM {{forest_predictions}}
