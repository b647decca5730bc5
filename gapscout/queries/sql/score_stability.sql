-- Per market, how differently its cells spread over ten score bands than four weeks before.
WITH banded AS (
    SELECT market_id, scenario_date = DATE '2025-03-03' AS is_run,
           least(9, greatest(0, floor(round(predicted_gap_score * 100, 1) / 10))) AS own_band
    FROM $current_predictions
    WHERE intervention_type = 0 AND predicted_gap_score IS NOT NULL
      AND scenario_date IN (DATE '2025-03-03', DATE '2025-02-03')
),
shares AS (
    SELECT market_id, count(*) FILTER (is_run) AS cells, count(*) FILTER (NOT is_run) AS baseline_cells,
           greatest(count(*) FILTER (is_run AND own_band = band) / nullif(cells, 0), 0.0001) AS now,
           greatest(count(*) FILTER (NOT is_run AND own_band = band) / nullif(baseline_cells, 0), 0.0001) AS before
    FROM (SELECT *, unnest(range(10)) AS band FROM banded)
    GROUP BY market_id, band
)
SELECT market_id, cells, baseline_cells,
       sum((now - before) * ln(now / before)) FILTER (baseline_cells > 0) AS stability_index,
       coalesce(stability_index > 0.25, false) AS alert
FROM shares WHERE cells > 0
GROUP BY market_id, cells, baseline_cells
