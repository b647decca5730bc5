WITH expected AS (
    SELECT h3_index, market_id, unnest((SELECT list(DISTINCT feature_date) FROM feature_snapshots)) AS feature_date
    FROM grid_cells
)
SELECT feature_date, expected.market_id, count(*) AS expected_cells, count(*) - count(created_at) AS missing_cells,
       count(created_at) FILTER (rsrp_median_dbm IS NULL OR pop_density_per_km2 IS NULL) AS incomplete_cells,
       (missing_cells + incomplete_cells) / expected_cells AS unusable_share,
       missing_cells = 0 AND unusable_share < 0.05 AS passed
FROM expected LEFT JOIN $current_snapshots USING (h3_index, feature_date)
GROUP BY feature_date, expected.market_id
