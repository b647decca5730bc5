WITH RECURSIVE gaps AS (
    SELECT g.*, predicted_gap_score FROM grid_cells g JOIN $scored_cells USING (h3_index)
    WHERE predicted_gap_score >= 0.40
),
reached (h3_index, origin) AS (
    SELECT h3_index, h3_index FROM gaps
    UNION
    SELECT neighbour_index, origin FROM reached JOIN $cell_neighbours USING (h3_index)
    WHERE origin < neighbour_index AND neighbour_index IN (SELECT h3_index FROM gaps)
)
SELECT h3_index, market_id, region_id, count(*) OVER region AS region_cells,
       sum(area_km2) OVER region AS region_area_km2, avg(predicted_gap_score) OVER region AS region_mean_score
FROM gaps JOIN (SELECT h3_index, min(origin) AS region_id FROM reached GROUP BY ALL) USING (h3_index)
WINDOW region AS (PARTITION BY region_id)
