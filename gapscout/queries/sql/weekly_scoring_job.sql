SELECT * FROM $ranked(newest_returns)
WHERE (SELECT bool_and(passed) FROM $freshness_gate WHERE as_of_date = DATE '2025-03-10')
  AND (SELECT passed FROM $completeness_gate WHERE feature_date = DATE '2025-03-10')
