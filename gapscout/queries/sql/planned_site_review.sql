-- Each planned tower with its cell's best rank, and the best-ranked top cell within 5 km if that is better.
WITH ranks AS (SELECT h3_index, min(roi_rank_in_market) AS best_rank FROM $build_list_gap_reduction GROUP BY ALL),
sites AS (SELECT * FROM $placed_towers LEFT JOIN ranks USING (h3_index) WHERE status = 'planned'),
better AS (
    SELECT tower_id, near.h3_index AS better_cell, other.best_rank AS better_rank, near.distance_km AS better_cell_km
    FROM sites
    JOIN $cell_distances near USING (latitude, longitude)
    JOIN grid_cells cell ON cell.h3_index = near.h3_index AND cell.market_id = sites.market_id
    JOIN ranks other ON other.h3_index = near.h3_index
    WHERE near.distance_km <= 5 AND other.best_rank <= 100
      AND (other.best_rank < sites.best_rank OR sites.best_rank IS NULL)
    QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY better_rank, better_cell) = 1
)
SELECT tower_id, h3_index, market_id, best_rank,
       CASE WHEN best_rank <= 100 THEN 'agrees' WHEN best_rank > 100 THEN 'ranked_low' ELSE 'unlisted' END AS verdict,
       better_cell, better_rank, better_cell_km
FROM sites LEFT JOIN better USING (tower_id)
