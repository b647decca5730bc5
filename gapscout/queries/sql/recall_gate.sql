WITH runs AS (
    SELECT scenario_date,
           count(*) FILTER (score >= 0.40 AND is_gap) AS true_positives,
           count(*) FILTER (score >= 0.40 AND NOT is_gap) AS false_positives,
           count(*) FILTER (score < 0.40 AND is_gap) AS false_negatives,
           count(*) FILTER (score < 0.40 AND NOT is_gap) AS true_negatives,
           true_positives / greatest(1, true_positives + false_positives) AS gap_precision,
           true_positives / greatest(1, true_positives + false_negatives) AS gap_recall,
           2 * true_positives / greatest(1, 2 * true_positives + false_positives + false_negatives) AS f1,
           gap_recall >= 0.70 AS passed
    FROM (SELECT DISTINCT scenario_date FROM scenario_predictions) LEFT JOIN $labelled_scores USING (scenario_date)
    GROUP BY scenario_date
)
SELECT *, scenario_date IS NOT DISTINCT FROM (SELECT max(scenario_date) FROM runs WHERE passed) AS is_current FROM runs
