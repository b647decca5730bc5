WITH requests AS (
    SELECT request_id, request.market_id AS requested_market, cell.market_id, h3_index,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND request.market_id IS NOT NULL
                    AND coalesce(h3_resolution, 8) BETWEEN 7 AND 9, false) AS is_valid,
           list_filter(range(1, 5), lambda type: intervention_types IS NULL OR list_contains(intervention_types, type))
               AS types
    FROM scenario_requests request LEFT JOIN $position_cells cell USING (latitude, longitude)
)
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN h3_index IS NULL THEN 'off_grid'
            WHEN requests.market_id <> requested_market THEN 'wrong_market'
            WHEN is_regulatory_constrained IS NOT FALSE THEN 'not_buildable'
            WHEN len(types) = 0 THEN 'nothing_to_score'
            ELSE 'submitted' END AS status,
       CASE WHEN is_valid THEN h3_index END AS h3_index, types AS intervention_types
FROM requests LEFT JOIN $newest_snapshot USING (h3_index)
