-- The newest snapshot's scenarios as model inputs.
SELECT * FROM $scenario_inputs(scenario_features_job)
