SELECT h3_index, feature_date, count(*) AS tests, count(*) FILTER (gap_found) AS gap_tests,
       bool_or(gap_found)::BIGINT AS coverage_gap_label, min(observed_date) AS first_observed
FROM $placed_map_records JOIN $feature_dates ON observed_date BETWEEN feature_date AND feature_date + 180
WHERE layer = 'drive_test' AND gap_found IS NOT NULL
GROUP BY ALL
