-- Scenarios in the form that `model_scores` takes, for the champion model.
SELECT row_number() OVER () AS id, 'champion' AS model_name, h3_index, market_id, scenario_date, intervention_type,
       capex_usd, map(list(feature_name), list(value)) AS features
FROM (
    SELECT h3_index, market_id, scenario_date, intervention_type, capex_usd,
           CAST(COLUMNS(* EXCLUDE (h3_index, market_id, scenario_date, intervention_type, capex_usd)) AS DOUBLE)
    FROM $input
)
UNPIVOT INCLUDE NULLS (
    value FOR feature_name IN (COLUMNS(* EXCLUDE (h3_index, market_id, scenario_date, intervention_type, capex_usd)))
)
GROUP BY h3_index, market_id, scenario_date, intervention_type, capex_usd
