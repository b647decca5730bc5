SELECT scenario_date, count(h3_index) AS build_rows, count(DISTINCT h3_index) AS cells, build_rows > 1000 AS passed
FROM (SELECT scenario_date FROM scenario_predictions UNION SELECT DATE '2025-03-10')
LEFT JOIN $build_list_backfill USING (scenario_date)
GROUP BY scenario_date
