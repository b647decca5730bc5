-- Per date and market, the exact figures and the sorted scores that percentiles are taken from.
SELECT scenario_date, market_id, avg(coverage_opportunity_score) AS mean_score,
       stddev_samp(coverage_opportunity_score) AS std_score, count(*) AS n_cells,
       list(coverage_opportunity_score ORDER BY coverage_opportunity_score) AS sorted_values
FROM $build_list_backfill WHERE intervention_type = 1 GROUP BY ALL
