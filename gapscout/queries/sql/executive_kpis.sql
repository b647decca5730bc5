WITH scoped AS (
    SELECT cell.*, unnest(['market', 'tier', 'total']) AS scope_level,
           unnest([market_id, coalesce(density_tier, 'unknown'), 'all']) AS scope_name
    FROM $scored_cells cell LEFT JOIN markets USING (market_id)
)
SELECT scope_level, scope_name, count(*) AS cells, avg((predicted_gap_score < 0.40)::INTEGER) AS coverage_pct,
       avg(churn_rate) AS mean_churn_rate, count(roi_ratio) AS builds, coalesce(sum(capex_usd), 0) AS capex_usd,
       coalesce(sum(predicted_annual_revenue_uplift_usd), 0) AS annual_uplift_usd,
       sum(predicted_annual_revenue_uplift_usd) / nullif(sum(capex_usd), 0) AS capex_productivity
FROM scoped LEFT JOIN $best_builds USING (h3_index)
GROUP BY ALL
