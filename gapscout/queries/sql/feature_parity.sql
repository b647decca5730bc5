SELECT h3_index, feature_date, feature_name,
       first(value ORDER BY created_at) AS training_value, last(value ORDER BY created_at) AS serving_value
FROM $stored_feature_values GROUP BY ALL HAVING training_value IS DISTINCT FROM serving_value
