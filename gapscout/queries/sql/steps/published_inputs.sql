-- The scenarios of the two newest runs as model inputs, the newer for the challenger.
SELECT * REPLACE (if(scenario_date = DATE '2025-03-10', 'challenger', 'champion') AS model_name)
FROM $scenario_inputs(all_scenarios) WHERE scenario_date IN (DATE '2025-03-03', DATE '2025-03-10')
