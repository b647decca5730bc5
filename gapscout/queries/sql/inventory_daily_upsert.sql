WITH start AS (
    SELECT * EXCLUDE (ingested_at) FROM network_inventory
    QUALIFY row_number() OVER (PARTITION BY sector_id ORDER BY ingested_at DESC) = 1
),
exported AS (
    SELECT * EXCLUDE (file_name, line_no, record, error) FROM $checked_inventory WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY sector_id ORDER BY export_date DESC, file_name DESC, line_no DESC) = 1
),
merged AS (SELECT * FROM start ANTI JOIN exported USING (sector_id) UNION ALL BY NAME SELECT * FROM exported),
changed AS (SELECT * EXCLUDE (export_date) FROM merged EXCEPT SELECT * FROM start)
SELECT sector_id, * EXCLUDE (sector_id, export_date), export_date AS last_export_date,
       CASE WHEN sector_id NOT IN (SELECT sector_id FROM start) THEN 'inserted'
            WHEN sector_id IN (SELECT sector_id FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged
