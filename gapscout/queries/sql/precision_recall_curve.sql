WITH points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
           count(*) FILTER (is_gap) OVER falling AS true_positives,
           count(*) FILTER (NOT is_gap) OVER falling AS false_positives,
           true_positives / (true_positives + false_positives) AS gap_precision,
           true_positives / greatest(1, count(*) FILTER (is_gap) OVER ()) AS gap_recall,
           false_positives / greatest(1, count(*) FILTER (NOT is_gap) OVER ()) AS false_positive_rate
    FROM $labelled_scores WHERE scenario_date = DATE '2025-03-03' WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, point_no IS NOT DISTINCT FROM (SELECT min(point_no) FROM points WHERE gap_recall >= 0.70) AS strictest_passing
FROM points
