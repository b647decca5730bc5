-- The newest labelled cells in the form that `model_scores` takes, once for each saved model.
WITH cells AS (
    SELECT h3_index, map(list(feature_name), list(value)) AS features
    FROM $current_feature_values WHERE feature_date = DATE '2025-03-10' GROUP BY ALL
),
per_model AS (
    SELECT features, coverage_gap_label, unnest((SELECT list(DISTINCT model_name) FROM model_trees)) AS model_name
    FROM cells JOIN $export_training_set_job USING (h3_index)
)
SELECT row_number() OVER () AS id, * FROM per_model
