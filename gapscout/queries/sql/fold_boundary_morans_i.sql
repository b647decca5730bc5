WITH cells AS (SELECT *, coverage_gap_label - avg(coverage_gap_label) OVER () AS z FROM $folded_cells),
pairs AS (
    SELECT a.fold, a.h3_index, a.z * b.z AS product
    FROM $cell_neighbours link
    JOIN cells a ON a.h3_index = link.h3_index
    JOIN cells b ON b.h3_index = link.neighbour_index
    WHERE a.fold IS DISTINCT FROM b.fold
)
SELECT fold, count(h3_index) AS boundary_pairs, count(DISTINCT h3_index) AS boundary_cells,
       avg(product) / (SELECT nullif(avg(z * z), 0) FROM cells) AS morans_i
FROM (SELECT DISTINCT fold FROM cells WHERE fold IS NOT NULL) LEFT JOIN pairs USING (fold)
GROUP BY fold
