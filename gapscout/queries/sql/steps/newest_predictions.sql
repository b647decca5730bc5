-- The champion's score of each scenario of the newest snapshot, with the cell's revenue.
SELECT h3_index, market_id, scenario_date, intervention_type, capex_usd, score AS predicted_gap_score,
       features['revenue_per_km2'] AS revenue_per_km2
FROM $newest_scenario_inputs JOIN $model_scores(newest_scenario_inputs) USING (id)
