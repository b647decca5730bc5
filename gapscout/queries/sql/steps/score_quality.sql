-- The metrics of each `scope` of labelled scores. The AUC is the rank-sum statistic.
WITH placed AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(is_gap::INTEGER) OVER (PARTITION BY scope ORDER BY score DESC) AS precision_here
    FROM $input WINDOW rising AS (PARTITION BY scope ORDER BY score)
)
SELECT scope, count(*) AS cells, count(*) FILTER (is_gap) AS gap_cells,
       (avg(mid_rank) FILTER (is_gap) - (gap_cells + 1) / 2) / nullif(cells - gap_cells, 0) AS roc_auc,
       avg(precision_here) FILTER (is_gap) AS average_precision,
       coalesce(avg(is_gap::INTEGER) FILTER (score >= 0.40), 0) AS gap_precision,
       coalesce(avg((score >= 0.40)::INTEGER) FILTER (is_gap), 0) AS gap_recall,
       coalesce(2 * gap_precision * gap_recall / nullif(gap_precision + gap_recall, 0), 0) AS f1
FROM placed GROUP BY scope
