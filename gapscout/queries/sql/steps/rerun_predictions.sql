-- The current predictions of the largest market, and the first ones of all others.
WITH first_versions AS (
    SELECT DISTINCT ON (h3_index, scenario_date, intervention_type) * FROM scenario_predictions ORDER BY scored_at
),
mixed AS (
    SELECT * FROM first_versions ANTI JOIN $largest_market USING (market_id)
    UNION ALL SELECT * FROM $current_predictions SEMI JOIN $largest_market USING (market_id)
)
SELECT p.*, s.revenue_per_km2
FROM mixed p JOIN $current_snapshots s ON s.h3_index = p.h3_index AND s.feature_date = p.scenario_date
WHERE scenario_date = DATE '2025-03-03'
