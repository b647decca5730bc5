-- The accounts as they stood when 2025-02-24 began, with their cells.
SELECT * FROM (
    SELECT DISTINCT ON (subscriber_id) * FROM subscriber_records WHERE updated_at < '2025-02-24 00:00:00+00'
    ORDER BY updated_at DESC
) JOIN $position_cells USING (latitude, longitude)
