-- The newest labelled cells with their fold.
WITH blocks AS (
    SELECT block_id, (row_number() OVER (ORDER BY block_id) - 1) // greatest(1, count(*) OVER () // 5) AS part
    FROM $export_training_set_job GROUP BY block_id
)
SELECT h3_index, market_id, block_id, CASE WHEN part < 5 THEN part END AS fold, coverage_gap_label
FROM $export_training_set_job JOIN blocks USING (block_id)
