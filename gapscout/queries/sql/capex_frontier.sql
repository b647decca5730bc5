SELECT h3_index, market_id, intervention_type, capex_usd, roi_ratio, row_number() OVER queue AS list_position,
       sum(capex_usd) OVER queue AS cumulative_capex_usd,
       sum(predicted_annual_revenue_uplift_usd) OVER queue AS cumulative_uplift_usd,
       cumulative_capex_usd <= sum(capex_usd) OVER () / 10 AS funded
FROM $best_builds WINDOW queue AS (ORDER BY roi_ratio DESC, h3_index)
