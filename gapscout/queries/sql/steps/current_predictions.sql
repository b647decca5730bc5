-- The newest prediction of each cell, date and intervention.
SELECT * FROM scenario_predictions
QUALIFY row_number() OVER (PARTITION BY h3_index, scenario_date, intervention_type ORDER BY scored_at DESC) = 1
