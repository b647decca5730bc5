-- The newest row of each cell and date.
SELECT * FROM feature_snapshots
QUALIFY row_number() OVER (PARTITION BY h3_index, feature_date ORDER BY created_at DESC) = 1
