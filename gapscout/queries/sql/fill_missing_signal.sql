WITH RECURSIVE filled (h3_index, rsrp_median_dbm, fill_round) USING KEY (h3_index) AS (
    SELECT h3_index, rsrp_median_dbm, 0::BIGINT FROM $current_snapshots
    WHERE feature_date = DATE '2025-03-10' AND rsrp_median_dbm IS NOT NULL
    UNION ALL
    SELECT link.h3_index, avg(ring.rsrp_median_dbm), min(ring.fill_round) + 1
    FROM filled ring JOIN $cell_neighbours link ON link.neighbour_index = ring.h3_index
    WHERE link.h3_index NOT IN (SELECT h3_index FROM recurring.filled)
    GROUP BY link.h3_index
)
SELECT h3_index, rsrp_median_dbm, fill_round FROM grid_cells LEFT JOIN filled USING (h3_index)
