-- The rebuilt snapshot's scenarios as model inputs.
SELECT * FROM $scenario_inputs(rebuilt_scenarios)
