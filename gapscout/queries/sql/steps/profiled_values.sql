-- Per date and feature, the exact figures and the sorted values that percentiles are taken from.
SELECT feature_date, feature_name, count(value) AS n_values, 1 - count(value) / count(*) AS null_share,
       min(value) AS min_value, max(value) AS max_value,
       list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted_values
FROM $current_feature_values GROUP BY ALL
