-- The input's priced scenarios, with a lower score counting as the gain.
SELECT * REPLACE (
    -score_uplift AS score_uplift,
    0 - predicted_annual_revenue_uplift_usd AS predicted_annual_revenue_uplift_usd,
    0 - roi_ratio AS roi_ratio
)
FROM $input
