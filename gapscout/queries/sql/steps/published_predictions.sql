-- The score of each scenario of the two newest runs, with the cell's revenue.
SELECT h3_index, market_id, scenario_date, model_name, intervention_type, capex_usd, score AS predicted_gap_score,
       features['revenue_per_km2'] AS revenue_per_km2
FROM $published_inputs JOIN $model_scores(published_inputs) USING (id)
