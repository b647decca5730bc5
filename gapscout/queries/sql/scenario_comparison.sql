SELECT h3_index, market_id, baseline_score,
       max(score_uplift) FILTER (intervention_type = 1) AS macro_tower_uplift,
       max(roi_ratio) FILTER (intervention_type = 1) AS macro_tower_roi,
       max(score_uplift) FILTER (intervention_type = 2) AS small_cell_uplift,
       max(roi_ratio) FILTER (intervention_type = 2) AS small_cell_roi,
       max(score_uplift) FILTER (intervention_type = 3) AS spectrum_upgrade_uplift,
       max(roi_ratio) FILTER (intervention_type = 3) AS spectrum_upgrade_roi,
       max(score_uplift) FILTER (intervention_type = 4) AS fiber_backhaul_uplift,
       max(roi_ratio) FILTER (intervention_type = 4) AS fiber_backhaul_roi,
       first(intervention_name ORDER BY roi_ratio DESC, intervention_type)
           FILTER (intervention_type BETWEEN 1 AND 4 AND score_uplift > 0 AND roi_ratio IS NOT NULL) AS recommended
FROM $priced_predictions WHERE scenario_date = DATE '2025-03-03' GROUP BY ALL
