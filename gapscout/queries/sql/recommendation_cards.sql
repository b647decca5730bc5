-- For each answered request, the build that lowers the gap score with the best positive return, if any.
WITH options AS (
    SELECT answer.*, (baseline_score - coverage_opportunity_score) / 100.0 * revenue_per_km2 * 12 / capex_usd AS roi,
           coalesce(coverage_opportunity_score < baseline_score AND roi > 0, false) AS pays
    FROM $what_if_job answer JOIN $newest_snapshot USING (h3_index)
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS options_compared FROM options
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pays DESC, roi DESC, intervention_type) = 1
)
SELECT request_id, h3_index, market_id, options_compared,
       CASE WHEN pays THEN intervention_name END AS recommended,
       CASE WHEN pays THEN roi END AS roi_ratio,
       CASE WHEN pays THEN ceil(12 / roi)::BIGINT END AS payback_months,
       CASE WHEN pays
            THEN format('A {} for ${:,} takes the gap score from {:.1f} to {:.1f} and pays back in {:,} {}.',
                        replace(intervention_name, '_', ' '), capex_usd::BIGINT, baseline_score,
                        coverage_opportunity_score, payback_months, if(payback_months = 1, 'month', 'months'))
            ELSE 'None of the builds asked about is known to pay back here.' END AS advice
FROM best
