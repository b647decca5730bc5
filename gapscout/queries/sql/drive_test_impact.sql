-- Per market, the cells that were tested in the 90 days both before and after their newest tower went live.
WITH launches AS (SELECT h3_index, max(commissioned_date) AS launched FROM $placed_towers GROUP BY ALL),
tests AS (
    SELECT market_id, h3_index, gap_found::INTEGER AS gap, observed_date - launched AS day
    FROM $placed_map_records JOIN launches USING (h3_index)
    WHERE layer = 'drive_test' AND gap_found IS NOT NULL AND day BETWEEN -90 AND 89
),
sides AS (SELECT market_id, h3_index, day >= 0 AS is_after, count(*) AS tests, avg(gap) AS rate FROM tests GROUP BY ALL)
SELECT market_id, count(*) AS paired_cells,
       sum(earlier.tests)::BIGINT AS tests_before, sum(later.tests)::BIGINT AS tests_after,
       avg(earlier.rate) AS gap_rate_before, avg(later.rate) AS gap_rate_after,
       gap_rate_after - gap_rate_before AS gap_rate_change
FROM sides earlier JOIN sides later USING (market_id, h3_index)
WHERE later.is_after AND NOT earlier.is_after
GROUP BY market_id
