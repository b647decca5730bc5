WITH vectors AS (
    SELECT h3_index, market_id, coverage_gap_label, list_value(UNPACK(CAST(COLUMNS(* EXCLUDE (
        h3_index, feature_date, market_id, h3_resolution, coverage_gap_label, roi_label_usd, created_at
    )) AS DOUBLE))) AS features
    FROM $current_snapshots WHERE feature_date = DATE '2025-03-10'
)
SELECT *, features[1:31] AS numeric_features, features[32:33] AS bool_features, features[26:28] AS synthetic_features
FROM vectors
