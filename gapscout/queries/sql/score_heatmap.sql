SELECT resolution AS zoom_resolution, parent_index, count(*) AS cells,
       count(*) FILTER (predicted_gap_score >= 0.40) AS gap_cells, avg(score) AS mean_score, max(score) AS max_score,
       sum(score * pop_density_per_km2) FILTER (pop_density_per_km2 > 0)
           / sum(pop_density_per_km2) FILTER (pop_density_per_km2 > 0) AS population_weighted_score
FROM (SELECT *, round(predicted_gap_score * 100, 1) AS score FROM $scored_cells) JOIN $cell_parents USING (h3_index)
GROUP BY ALL
