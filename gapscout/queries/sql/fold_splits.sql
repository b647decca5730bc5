WITH sides AS (
    SELECT tested AS fold, if(cell.fold = tested, 'test', 'train') AS side, count(DISTINCT block_id) AS blocks,
           count(*) AS cells, count(*) FILTER (coverage_gap_label = 1) AS gap_cells
    FROM (SELECT *, unnest(range(5)) AS tested FROM $folded_cells) cell GROUP BY ALL
)
SELECT *, gap_cells / cells AS positive_rate FROM sides QUALIFY count(*) OVER (PARTITION BY fold) = 2
