-- The return of every scored scenario. The input has predictions with their cell's revenue.
SELECT h3_index, market_id, scenario_date, option.intervention_type,
       CASE option.intervention_type WHEN 1 THEN 'macro_tower' WHEN 2 THEN 'small_cell'
            WHEN 3 THEN 'spectrum_upgrade' WHEN 4 THEN 'fiber_backhaul' END AS intervention_name,
       option.capex_usd,
       round(base.predicted_gap_score * 100, 1) AS baseline_score,
       round(option.predicted_gap_score * 100, 1) AS coverage_opportunity_score,
       coverage_opportunity_score - baseline_score AS score_uplift,
       round(score_uplift / 100.0 * option.revenue_per_km2 * 12, 2) AS predicted_annual_revenue_uplift_usd,
       score_uplift / 100.0 * option.revenue_per_km2 * 12 / nullif(option.capex_usd, 0) AS roi_ratio
FROM $input option JOIN $input base USING (h3_index, market_id, scenario_date)
WHERE base.intervention_type = 0 AND score_uplift IS NOT NULL
