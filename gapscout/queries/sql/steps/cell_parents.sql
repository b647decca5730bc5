-- The parents of every known cell id at resolutions 4 to 6.
WITH cells AS (
    SELECT h3_index FROM grid_cells
    UNION SELECT h3_index FROM feature_snapshots
    UNION SELECT h3_index FROM scenario_predictions
)
SELECT h3_index, resolution, printf('%015x',
    (('0x' || h3_index)::BIGINT & ~(15::BIGINT << 52)) | (resolution << 52)
    | ((1::BIGINT << (3 * (15 - resolution))) - 1)
) AS parent_index
FROM (SELECT h3_index, unnest(range(4, 7)) AS resolution FROM cells)
