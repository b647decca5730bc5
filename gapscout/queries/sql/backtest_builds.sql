WITH ranks AS (
    SELECT h3_index, min(roi_rank_in_market) AS best_rank FROM $build_list_backfill
    WHERE scenario_date = DATE '2024-03-04' GROUP BY ALL
)
SELECT market_id, count(*) AS sites, count(best_rank) AS listed_sites, count(*) FILTER (best_rank <= 100) AS top_sites,
       top_sites / sites AS hit_rate, median(best_rank::DOUBLE) AS median_rank
FROM $placed_towers LEFT JOIN ranks USING (h3_index)
WHERE commissioned_date >= DATE '2024-03-04' AND commissioned_date < DATE '2025-03-04'
GROUP BY market_id
