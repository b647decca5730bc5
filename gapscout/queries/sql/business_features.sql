SELECT h3_index,
       coalesce(sum(monthly_revenue_usd) FILTER (churned IS NOT TRUE), 0) / area_km2 AS revenue_per_km2,
       count(*) FILTER (churned) / count(*) AS churn_rate,
       1000 * coalesce(sum(complaints), 0) / count(*) AS complaint_rate_per_1k,
       avg((nps >= 9)::INTEGER) FILTER (nps BETWEEN 0 AND 10) AS nps_promoter_pct,
       avg((nps <= 6)::INTEGER) FILTER (nps BETWEEN 0 AND 10) AS nps_detractor_pct,
       CASE WHEN avg(monthly_revenue_usd) FILTER (churned IS NOT TRUE) < 40 THEN 1
            WHEN avg(monthly_revenue_usd) FILTER (churned IS NOT TRUE) < 60 THEN 2
            WHEN avg(monthly_revenue_usd) FILTER (churned IS NOT TRUE) >= 60 THEN 3 END::BIGINT AS arpu_tier
FROM $placed_accounts GROUP BY h3_index, area_km2
