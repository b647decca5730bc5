-- The input builds as planners see them, numbered within their market.
SELECT market_id,
       row_number() OVER (PARTITION BY market_id ORDER BY roi_rank_in_market, h3_index, intervention_type)
           AS list_position,
       h3_index, intervention_name, coverage_opportunity_score, score_uplift, predicted_annual_revenue_uplift_usd,
       roi_ratio, roi_rank_in_market, capex_usd
FROM $input
