SELECT request_id, intervention_type, answer.* EXCLUDE (scenario_date, intervention_type)
FROM (
    SELECT request_id, h3_index, unnest(intervention_types) AS intervention_type
    FROM $request_status_stream WHERE status = 'submitted'
) JOIN $newest_returns answer USING (h3_index, intervention_type)
