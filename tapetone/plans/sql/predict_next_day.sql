WITH to_score AS MATERIALIZED {{latest_features}}
SELECT * FROM {{forest_predictions}}
