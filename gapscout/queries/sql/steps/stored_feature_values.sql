-- Every distinct stored snapshot row in long form, with booleans as 0 and 1.
SELECT *
FROM (
    SELECT DISTINCT h3_index, feature_date, market_id, created_at,
           CAST(COLUMNS(* EXCLUDE (
               h3_index, feature_date, market_id, created_at, h3_resolution, coverage_gap_label, roi_label_usd
           )) AS DOUBLE)
    FROM feature_snapshots
)
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (h3_index, feature_date, market_id, created_at))))
