WITH cells AS (
    SELECT h3_index, g.market_id, coverage_gap_label - avg(coverage_gap_label) OVER (PARTITION BY g.market_id) AS z
    FROM grid_cells g JOIN $export_training_set_job USING (h3_index)
),
pairs AS (
    SELECT a.market_id, count(*) AS pairs, sum(a.z * b.z) AS products
    FROM $cell_neighbours link
    JOIN cells a ON a.h3_index = link.h3_index
    JOIN cells b ON b.h3_index = link.neighbour_index
    GROUP BY ALL
)
SELECT market_id, count(*) AS cells, coalesce(pairs, 0) AS links,
       count(*) / pairs * products / nullif(sum(z * z), 0) AS morans_i, -1 / nullif(count(*) - 1, 0) AS expected_i
FROM cells LEFT JOIN pairs USING (market_id)
GROUP BY market_id, pairs, products
