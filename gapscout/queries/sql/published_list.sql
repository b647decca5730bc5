SELECT market_id,
       row_number() OVER (PARTITION BY market_id ORDER BY roi_rank_in_market, h3_index, intervention_type)
           AS list_position,
       scenario_date, h3_index, intervention_name, coverage_opportunity_score, score_uplift,
       predicted_annual_revenue_uplift_usd, roi_ratio, roi_rank_in_market, capex_usd, previous_rank
FROM $ranked(published_reductions)
LEFT JOIN (
    SELECT market_id, h3_index, intervention_type, roi_rank_in_market AS previous_rank
    FROM $ranked(published_reductions) WHERE scenario_date = DATE '2025-03-03'
) USING (market_id, h3_index, intervention_type)
WHERE scenario_date = DATE '2025-03-10'
QUALIFY list_position <= 100
